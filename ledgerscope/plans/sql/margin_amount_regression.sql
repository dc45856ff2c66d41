WITH w AS (
    SELECT project_state AS g, CAST(payment_amount AS DOUBLE) AS x, profit_margin_percentage AS y
    FROM {{winsorized_payments}} AS t
    WHERE payment_amount IS NOT NULL AND profit_margin_percentage IS NOT NULL
),
s AS (
    SELECT g, COUNT(*) AS n, AVG(x) AS mx, AVG(y) AS my, VAR_SAMP(x) AS vx, VAR_SAMP(y) AS vy,
           COVAR_SAMP(x, y) AS cxy
    FROM w GROUP BY g
)
SELECT g AS project_state, n,
       CASE WHEN n >= 2 AND vx <> 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx <> 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx <> 0 AND vy <> 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM s
