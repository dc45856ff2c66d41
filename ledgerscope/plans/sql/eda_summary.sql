WITH c AS (SELECT * FROM {{clean_payments}} AS t),
long AS (
    SELECT 1 AS pos, 'payment_amount' AS variable, CAST(payment_amount AS DOUBLE) AS value FROM c
    UNION ALL SELECT 2, 'project_profit_margin', CAST(project_profit_margin AS DOUBLE) FROM c
    UNION ALL SELECT 3, 'year', CAST(year AS DOUBLE) FROM c
    UNION ALL SELECT 4, 'month', CAST(month AS DOUBLE) FROM c
    UNION ALL SELECT 5, 'profit_margin_percentage', profit_margin_percentage FROM c
)
SELECT variable, COUNT(value) AS count, AVG(value) AS mean, STDDEV_SAMP(value) AS std,
       MIN(value) AS min, QUANTILE_CONT(value, 0.25) AS p25, QUANTILE_CONT(value, 0.5) AS p50,
       QUANTILE_CONT(value, 0.75) AS p75, MAX(value) AS max
FROM long
GROUP BY pos, variable
ORDER BY pos
