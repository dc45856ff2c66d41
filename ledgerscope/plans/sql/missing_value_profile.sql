WITH s AS (SELECT * FROM {{star_join_wide}} AS w)
SELECT 'payment_amount' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT(payment_amount) AS null_count, 0::BIGINT AS placeholder_count FROM s
UNION ALL SELECT 'customer_name', COUNT(*), COUNT(*) - COUNT(customer_name),
       COUNT(*) FILTER (WHERE customer_name = 'N/A') FROM s
UNION ALL SELECT 'customer_segment', COUNT(*), COUNT(*) - COUNT(customer_segment),
       COUNT(*) FILTER (WHERE customer_segment = 'N/A') FROM s
UNION ALL SELECT 'project_name', COUNT(*), COUNT(*) - COUNT(project_name),
       COUNT(*) FILTER (WHERE project_name = 'N/A') FROM s
UNION ALL SELECT 'project_state', COUNT(*), COUNT(*) - COUNT(project_state),
       COUNT(*) FILTER (WHERE project_state = 'N/A') FROM s
UNION ALL SELECT 'project_profit_margin', COUNT(*), COUNT(*) - COUNT(project_profit_margin), 0 FROM s
UNION ALL SELECT 'year', COUNT(*), COUNT(*) - COUNT(year), 0 FROM s
UNION ALL SELECT 'month', COUNT(*), COUNT(*) - COUNT(month), 0 FROM s
UNION ALL SELECT 'month_name', COUNT(*), COUNT(*) - COUNT(month_name),
       COUNT(*) FILTER (WHERE month_name = 'N/A') FROM s
