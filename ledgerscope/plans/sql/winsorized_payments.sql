WITH c AS (SELECT * FROM {{clean_payments}} AS t),
ranked AS (
    SELECT profit_margin_percentage AS v,
           ROW_NUMBER() OVER (ORDER BY profit_margin_percentage) AS rn,
           COUNT(*) OVER () AS n
    FROM c WHERE profit_margin_percentage IS NOT NULL
),
b AS (
    SELECT MAX(CASE WHEN rn = n // 20 + 1 THEN v END) AS lo,
           MAX(CASE WHEN rn = n - n // 20 THEN v END) AS hi
    FROM ranked
)
SELECT payment_amount, customer_name, customer_segment, project_name, project_state,
       project_profit_margin, year, month, month_name,
       CASE WHEN profit_margin_percentage < b.lo THEN b.lo
            WHEN profit_margin_percentage > b.hi THEN b.hi
            ELSE profit_margin_percentage END AS profit_margin_percentage
FROM c, b
