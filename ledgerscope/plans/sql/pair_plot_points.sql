WITH w AS (
    SELECT project_state, CAST(payment_amount AS DOUBLE) AS a, CAST(project_profit_margin AS DOUBLE) AS m,
           CAST(year AS DOUBLE) AS y, CAST(month AS DOUBLE) AS mo, profit_margin_percentage AS p
    FROM {{winsorized_payments}} AS t
),
pairs AS (
    SELECT 'payment_amount' AS x_var, 'project_profit_margin' AS y_var, project_state, a AS x, m AS y FROM w
    UNION ALL SELECT 'payment_amount', 'year', project_state, a, y FROM w
    UNION ALL SELECT 'project_profit_margin', 'year', project_state, m, y FROM w
    UNION ALL SELECT 'payment_amount', 'month', project_state, a, mo FROM w
    UNION ALL SELECT 'project_profit_margin', 'month', project_state, m, mo FROM w
    UNION ALL SELECT 'year', 'month', project_state, y, mo FROM w
    UNION ALL SELECT 'payment_amount', 'profit_margin_percentage', project_state, a, p FROM w
    UNION ALL SELECT 'project_profit_margin', 'profit_margin_percentage', project_state, m, p FROM w
    UNION ALL SELECT 'year', 'profit_margin_percentage', project_state, y, p FROM w
    UNION ALL SELECT 'month', 'profit_margin_percentage', project_state, mo, p FROM w
)
SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
