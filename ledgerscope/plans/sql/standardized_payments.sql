WITH w AS (
    SELECT CAST(payment_amount AS DOUBLE) AS payment_amount,
           CAST(project_profit_margin AS DOUBLE) AS project_profit_margin, profit_margin_percentage
    FROM {{winsorized_payments}} AS t
    WHERE payment_amount IS NOT NULL AND project_profit_margin IS NOT NULL
      AND profit_margin_percentage IS NOT NULL
),
s AS (
    SELECT AVG(payment_amount) AS ma, AVG(project_profit_margin) AS mm, AVG(profit_margin_percentage) AS mp,
           CASE WHEN STDDEV_POP(payment_amount) = 0 THEN 1.0 ELSE STDDEV_POP(payment_amount) END AS sa,
           CASE WHEN STDDEV_POP(project_profit_margin) = 0 THEN 1.0 ELSE STDDEV_POP(project_profit_margin) END AS sm,
           CASE WHEN STDDEV_POP(profit_margin_percentage) = 0 THEN 1.0 ELSE STDDEV_POP(profit_margin_percentage) END AS sp
    FROM w
)
SELECT payment_amount, project_profit_margin, profit_margin_percentage,
       (payment_amount - ma) / sa AS z_payment_amount,
       (project_profit_margin - mm) / sm AS z_project_profit_margin,
       (profit_margin_percentage - mp) / sp AS z_profit_margin_percentage
FROM w, s
