SELECT DISTINCT c.customer_key, c.source_customer_key, c.customer_name, c.customer_segment
FROM dim_customer c
WHERE NOT EXISTS (SELECT 1 FROM fact_payment f WHERE f.customer_key = c.customer_key)
