WITH c AS (SELECT * FROM {{clean_payments}} AS t),
long AS (
    SELECT 'payment_amount' AS variable, CAST(payment_amount AS DOUBLE) AS value FROM c
    UNION ALL SELECT 'project_profit_margin', CAST(project_profit_margin AS DOUBLE) FROM c
    UNION ALL SELECT 'year', CAST(year AS DOUBLE) FROM c
    UNION ALL SELECT 'month', CAST(month AS DOUBLE) FROM c
    UNION ALL SELECT 'profit_margin_percentage', profit_margin_percentage FROM c
),
q AS (
    SELECT variable, COUNT(value) AS n, QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.75) AS q3
    FROM long GROUP BY variable
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.variable, f.n, f.q1, f.q3, f.lower_fence, f.upper_fence,
       COUNT(*) FILTER (WHERE l.value < f.lower_fence OR l.value > f.upper_fence) AS outlier_count
FROM f JOIN long l ON l.variable = f.variable
GROUP BY ALL
