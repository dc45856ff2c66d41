SELECT f.payment_amount, p.project_profit_margin
FROM fact_payment f
LEFT JOIN dim_project p ON f.project_key = p.project_key
