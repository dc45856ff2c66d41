SELECT * FROM {{clean_payments}} AS q
