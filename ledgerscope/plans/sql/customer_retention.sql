WITH paid AS (
    SELECT DISTINCT c.source_customer_key, date_trunc('month', d.full_date)::DATE AS month
    FROM fact_payment f
    JOIN (SELECT DISTINCT customer_key, source_customer_key FROM dim_customer) c USING (customer_key)
    JOIN dim_date d ON d.date_key = f.payment_date_key
    WHERE d.full_date IS NOT NULL
), started AS (
    SELECT source_customer_key, min(month) AS start_month FROM paid GROUP BY 1
), months AS (
    SELECT start_month, customers, unnest(range(0, 1 + datediff('month', start_month, (SELECT max(month) FROM paid))::INT)) AS months_later
    FROM (SELECT start_month, count(*) AS customers FROM started GROUP BY 1)
), counted AS (
    SELECT start_month, datediff('month', start_month, month) AS months_later, count(*) AS payers
    FROM paid JOIN started USING (source_customer_key) GROUP BY 1, 2
)
SELECT start_month, months_later::INT AS months_later, customers, coalesce(payers, 0) AS payers,
       coalesce(payers, 0) / customers AS share
FROM months LEFT JOIN counted USING (start_month, months_later)
