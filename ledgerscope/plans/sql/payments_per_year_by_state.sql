SELECT year, project_state, COUNT(dim_project_key) AS project_count
FROM {{star_join_wide}} AS s
WHERE year IS NOT NULL AND year <> 0
GROUP BY year, project_state
ORDER BY year, project_state
