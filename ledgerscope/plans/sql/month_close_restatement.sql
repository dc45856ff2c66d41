WITH delivered AS (
    SELECT s.year, s.month, s.month_name, s.project_profit_margin,
           COALESCE(CAST(l.load_started AS DATE) <= LAST_DAY(MAKE_DATE(s.year, s.month, 1)) + 2, FALSE) AS in_time
    FROM {{star_join_wide}} AS s LEFT JOIN etl_lineage l ON s.payment_lineage_key = l.lineage_key
    WHERE s.year IS NOT NULL AND s.year <> 0 AND s.project_state = 'Entregado'
)
SELECT year, month, month_name, COUNT(*) FILTER (in_time) AS payments_at_close,
       CAST(SUM(project_profit_margin) FILTER (in_time) AS DECIMAL(28, 2)) AS margin_at_close,
       COUNT(*) AS payment_count, CAST(SUM(project_profit_margin) AS DECIMAL(28, 2)) AS profit_margin
FROM delivered
GROUP BY year, month, month_name
ORDER BY year, month
