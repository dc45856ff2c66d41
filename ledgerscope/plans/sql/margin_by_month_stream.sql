SELECT * FROM {{margin_by_month}} AS q
