SELECT * FROM {{projects_per_year}} AS q
