WITH kept AS (
    SELECT payment_amount, customer_name, customer_segment, project_name, project_state,
           project_profit_margin, year, month, month_name
    FROM {{star_join_wide}} AS s
), dedup AS (SELECT DISTINCT * FROM kept),
no_null AS (
    SELECT * FROM dedup
    WHERE payment_amount IS NOT NULL AND customer_name IS NOT NULL AND customer_segment IS NOT NULL
      AND project_name IS NOT NULL AND project_state IS NOT NULL AND project_profit_margin IS NOT NULL
      AND year IS NOT NULL AND month IS NOT NULL AND month_name IS NOT NULL
)
SELECT 1 AS stage_order, 'star_join' AS stage, (SELECT COUNT(*) FROM kept) AS row_count
UNION ALL SELECT 2, 'deduplicated', (SELECT COUNT(*) FROM dedup)
UNION ALL SELECT 3, 'without_nulls', (SELECT COUNT(*) FROM no_null)
UNION ALL SELECT 4, 'clean', (SELECT COUNT(*) FROM {{clean_payments}} AS c)
