SELECT month, month_name, CAST(SUM(project_profit_margin) AS DECIMAL(28, 2)) AS profit_margin
FROM {{star_join_wide}} AS s
WHERE month BETWEEN 1 AND 12 AND project_state = 'Entregado'
GROUP BY month, month_name
ORDER BY month
