WITH payments AS (
    SELECT ROW_NUMBER() OVER () AS id, f.*, d.full_date AS payment_date, d.year, d.month, d.month_name
    FROM fact_payment f LEFT JOIN dim_date d ON f.payment_date_key = d.date_key
),
customers AS (
    SELECT p.id, v.* FROM payments p
    JOIN dim_customer k ON p.customer_key = k.customer_key
    JOIN dim_customer v ON v.source_customer_key = k.source_customer_key
    WHERE CAST(v.valid_from AS DATE) <= p.payment_date AND (v.valid_to IS NULL OR v.valid_to > p.payment_date)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY v.valid_from DESC, v.customer_key DESC) = 1
),
projects AS (
    SELECT p.id, v.* FROM payments p
    JOIN dim_project k ON p.project_key = k.project_key
    JOIN dim_project v ON v.source_project_key = k.source_project_key
    WHERE CAST(v.valid_from AS DATE) <= p.payment_date AND (v.valid_to IS NULL OR v.valid_to > p.payment_date)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY p.id ORDER BY v.valid_from DESC, v.project_key DESC) = 1
)
SELECT p.payment_key, p.payment_date, p.payment_amount, p.customer_key, c.customer_key AS valid_customer_key,
       c.customer_name, c.customer_segment, p.project_key, j.project_key AS valid_project_key,
       j.project_name, j.project_state, j.project_profit_margin, p.year, p.month, p.month_name
FROM payments p LEFT JOIN customers c ON p.id = c.id LEFT JOIN projects j ON p.id = j.id
