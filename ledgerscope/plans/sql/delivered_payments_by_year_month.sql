SELECT year, month, COUNT(dim_project_key) AS payment_count
FROM {{star_join_wide}} AS s
WHERE year IS NOT NULL AND year <> 0 AND project_state = 'Entregado'
GROUP BY year, month
ORDER BY year, month
