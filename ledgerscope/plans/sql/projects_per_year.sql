SELECT year, COUNT(dim_project_key) AS project_count
FROM {{star_join_wide}} AS s
WHERE year IS NOT NULL AND year <> 0 AND project_state = 'Entregado'
GROUP BY year
ORDER BY year
