SELECT year, month, month_name, CAST(SUM(project_profit_margin) AS DECIMAL(28, 2)) AS profit_margin
FROM {{star_join_wide}} AS s
WHERE year IS NOT NULL AND year <> 0 AND project_state = 'Entregado'
GROUP BY year, month, month_name
ORDER BY year, month
