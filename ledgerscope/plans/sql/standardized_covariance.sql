WITH z AS (SELECT * FROM {{standardized_payments}} AS t),
n AS (SELECT COUNT(*) AS n FROM z),
cells AS (
    SELECT 'payment_amount' AS row_var, 'payment_amount' AS col_var, SUM(z_payment_amount * z_payment_amount) AS s FROM z
    UNION ALL SELECT 'payment_amount', 'project_profit_margin', SUM(z_payment_amount * z_project_profit_margin) FROM z
    UNION ALL SELECT 'payment_amount', 'profit_margin_percentage', SUM(z_payment_amount * z_profit_margin_percentage) FROM z
    UNION ALL SELECT 'project_profit_margin', 'payment_amount', SUM(z_project_profit_margin * z_payment_amount) FROM z
    UNION ALL SELECT 'project_profit_margin', 'project_profit_margin', SUM(z_project_profit_margin * z_project_profit_margin) FROM z
    UNION ALL SELECT 'project_profit_margin', 'profit_margin_percentage', SUM(z_project_profit_margin * z_profit_margin_percentage) FROM z
    UNION ALL SELECT 'profit_margin_percentage', 'payment_amount', SUM(z_profit_margin_percentage * z_payment_amount) FROM z
    UNION ALL SELECT 'profit_margin_percentage', 'project_profit_margin', SUM(z_profit_margin_percentage * z_project_profit_margin) FROM z
    UNION ALL SELECT 'profit_margin_percentage', 'profit_margin_percentage', SUM(z_profit_margin_percentage * z_profit_margin_percentage) FROM z
)
SELECT row_var, col_var, CASE WHEN n >= 2 THEN s / (n - 1) END AS value FROM cells, n
