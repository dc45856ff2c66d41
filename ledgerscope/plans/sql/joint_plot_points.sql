SELECT project_state, CAST(payment_amount AS DOUBLE) AS x, profit_margin_percentage AS y
FROM {{winsorized_payments}} AS w
WHERE payment_amount IS NOT NULL AND profit_margin_percentage IS NOT NULL
