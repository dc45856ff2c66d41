WITH totals AS (
    SELECT c.source_customer_key, sum(p.payment_amount) AS amount_total
    FROM {{reconciled_payments}} p
    LEFT JOIN (SELECT DISTINCT customer_key, source_customer_key FROM dim_customer) c USING (customer_key)
    GROUP BY 1 HAVING sum(p.payment_amount) IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY amount_total DESC, source_customer_key NULLS LAST) AS customer_rank FROM totals
), running AS (
    SELECT *, sum(amount_total) OVER (ORDER BY customer_rank) AS cumulative_amount FROM ranked
)
SELECT source_customer_key, amount_total, customer_rank, cumulative_amount,
       cumulative_amount::DOUBLE / nullif((SELECT sum(amount_total) FROM totals), 0)::DOUBLE AS cumulative_share
FROM running
