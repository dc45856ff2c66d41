SELECT c.source_customer_key,
       count(DISTINCT c.customer_key) AS version_count,
       count(f.payment_key) AS payment_count,
       CAST(sum(f.payment_amount) AS DECIMAL(28,2)) AS amount_total
FROM fact_payment f FULL JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.source_customer_key
