WITH refs AS (
    SELECT 'customer_key' AS fk_column, f.customer_key AS key,
           EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key) AS known
    FROM fact_payment f
    UNION ALL
    SELECT 'project_key', f.project_key,
           EXISTS (SELECT 1 FROM dim_project d WHERE d.project_key = f.project_key)
    FROM fact_payment f
    UNION ALL
    SELECT 'payment_date_key', f.payment_date_key,
           EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.payment_date_key)
    FROM fact_payment f
)
SELECT fk_column, COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE key IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE key = 0) AS unknown_member_rows,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND NOT known) AS orphan_rows,
       COUNT(DISTINCT key) FILTER (WHERE key IS NOT NULL AND NOT known) AS orphan_keys
FROM refs
GROUP BY fk_column
