WITH w AS (
    SELECT CAST(payment_amount AS DOUBLE) AS a, CAST(project_profit_margin AS DOUBLE) AS m,
           profit_margin_percentage AS p
    FROM {{winsorized_payments}} AS t
    WHERE payment_amount IS NOT NULL AND project_profit_margin IS NOT NULL
      AND profit_margin_percentage IS NOT NULL
)
SELECT 'payment_amount' AS variable, COUNT(*) AS n, AVG(a) AS mean,
       CASE WHEN STDDEV_POP(a) = 0 THEN 1.0 ELSE STDDEV_POP(a) END AS scale FROM w
UNION ALL SELECT 'project_profit_margin', COUNT(*), AVG(m),
       CASE WHEN STDDEV_POP(m) = 0 THEN 1.0 ELSE STDDEV_POP(m) END FROM w
UNION ALL SELECT 'profit_margin_percentage', COUNT(*), AVG(p),
       CASE WHEN STDDEV_POP(p) = 0 THEN 1.0 ELSE STDDEV_POP(p) END FROM w
