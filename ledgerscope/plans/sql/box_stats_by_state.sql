WITH v AS (
    SELECT project_state AS g, profit_margin_percentage AS x
    FROM {{clean_payments}} AS c WHERE profit_margin_percentage IS NOT NULL
),
q AS (
    SELECT g, COUNT(*) AS n, QUANTILE_CONT(x, 0.25) AS q1, QUANTILE_CONT(x, 0.5) AS median,
           QUANTILE_CONT(x, 0.75) AS q3
    FROM v GROUP BY g
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q),
w AS (
    SELECT f.g, MIN(x) FILTER (WHERE x >= lf) AS wl, MAX(x) FILTER (WHERE x <= uf) AS wh,
           COUNT(*) FILTER (WHERE x < lf OR x > uf) AS flier_count
    FROM f JOIN v USING (g) GROUP BY f.g
)
SELECT f.g AS project_state, n, q1, median, q3,
       CASE WHEN wl > q1 THEN q1 ELSE wl END AS whisker_low,
       CASE WHEN wh < q3 THEN q3 ELSE wh END AS whisker_high, flier_count
FROM f JOIN w USING (g)
