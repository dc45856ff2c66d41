WITH k AS (
    SELECT 'dim_customer' AS table_name, customer_key AS key FROM dim_customer
    UNION ALL SELECT 'dim_project', project_key FROM dim_project
    UNION ALL SELECT 'dim_date', date_key FROM dim_date
    UNION ALL SELECT 'etl_lineage', lineage_key FROM etl_lineage
),
c AS (SELECT table_name, key, COUNT(*) AS rows FROM k GROUP BY table_name, key)
SELECT table_name, SUM(rows)::BIGINT AS row_count,
       COALESCE(SUM(rows) FILTER (WHERE key IS NULL), 0)::BIGINT AS null_keys,
       COUNT(key) AS distinct_keys,
       COUNT(*) FILTER (WHERE key IS NOT NULL AND rows > 1) AS repeated_keys,
       COALESCE(SUM(rows - 1) FILTER (WHERE key IS NOT NULL), 0)::BIGINT AS surplus_rows
FROM c
GROUP BY table_name
