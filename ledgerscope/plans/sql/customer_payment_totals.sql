SELECT COALESCE(f.customer_key, c.customer_key) AS customer_key,
       COUNT(f.payment_key) AS payment_count,
       CAST(SUM(f.payment_amount) AS DECIMAL(28, 2)) AS amount_total,
       BOOL_OR(c.customer_key IS NOT NULL) AS in_dimension
FROM fact_payment f
FULL JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1
