WITH w AS (SELECT * FROM {{winsorized_payments}} AS t),
vals AS (
    SELECT project_state, 'payment_amount' AS variable, CAST(payment_amount AS DOUBLE) AS value FROM w
    UNION ALL SELECT project_state, 'profit_margin_percentage', profit_margin_percentage FROM w
),
v AS (SELECT * FROM vals WHERE value IS NOT NULL),
tot AS (SELECT variable, COUNT(*) AS total FROM v GROUP BY variable),
g AS (
    SELECT variable, project_state, COUNT(*) AS n, STDDEV_SAMP(value) AS sd, MIN(value) AS mn, MAX(value) AS mx
    FROM v GROUP BY variable, project_state
),
p AS (
    SELECT g.*, t.total, sd * POW(n, -0.2) AS h
    FROM g JOIN tot t USING (variable) WHERE n >= 2 AND sd > 0
),
grid AS (
    SELECT p.*, UNNEST(RANGE(200)) AS grid_index FROM p
),
gx AS (
    SELECT *, CASE WHEN grid_index = 199 THEN mx + 3 * h
                   ELSE (mn - 3 * h) + grid_index * (((mx + 3 * h) - (mn - 3 * h)) / 199) END AS x
    FROM grid
)
SELECT gx.variable, gx.project_state, CAST(gx.grid_index AS INTEGER) AS grid_index, gx.x,
       SUM(EXP(-0.5 * ((gx.x - v.value) / gx.h) * ((gx.x - v.value) / gx.h))) / (gx.total * gx.h * SQRT(2 * PI())) AS density
FROM gx JOIN v ON v.variable = gx.variable AND v.project_state = gx.project_state
GROUP BY gx.variable, gx.project_state, gx.grid_index, gx.x, gx.total, gx.h
