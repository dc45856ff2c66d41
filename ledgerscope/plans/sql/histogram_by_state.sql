WITH v AS (
    SELECT project_state AS g, CAST(payment_amount AS DOUBLE) AS x
    FROM {{clean_payments}} AS c WHERE payment_amount IS NOT NULL
),
s AS (
    SELECT g, COUNT(*) AS n, MIN(x) AS a, MAX(x) AS b,
           QUANTILE_CONT(x, 0.75) - QUANTILE_CONT(x, 0.25) AS iqr
    FROM v GROUP BY g
),
w AS (
    SELECT *, (b - a) / (LOG2(n) + 1) AS sturges, 2 * iqr * POW(n, -1.0 / 3.0) AS fd FROM s
),
p AS (
    SELECT *, CASE WHEN a = b THEN 1
                   ELSE CAST(CEIL((b - a) / (CASE WHEN fd > 0 THEN LEAST(fd, sturges) ELSE sturges END)) AS INTEGER)
              END AS nb
    FROM w
),
bins AS (
    SELECT g, n, a, b, nb, UNNEST(RANGE(nb)) AS bin FROM p
),
edges AS (
    SELECT g, bin,
           CASE WHEN a = b THEN a - 0.5 ELSE a + bin * ((b - a) / nb) END AS lower,
           CASE WHEN a = b THEN a + 0.5 WHEN bin = nb - 1 THEN b ELSE a + (bin + 1) * ((b - a) / nb) END AS upper,
           CASE WHEN bin = nb - 1 THEN 'inf'::DOUBLE ELSE a + (bin + 1) * ((b - a) / nb) END AS open_upper
    FROM bins
),
counts AS (
    SELECT e.g, e.bin, COUNT(v.x) AS count
    FROM edges e LEFT JOIN v ON v.g = e.g AND v.x >= e.lower AND v.x < e.open_upper
    GROUP BY e.g, e.bin
)
SELECT e.g AS project_state, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper, c.count
FROM edges e JOIN counts c ON c.g = e.g AND c.bin = e.bin
