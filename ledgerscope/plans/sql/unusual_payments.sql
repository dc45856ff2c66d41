WITH data AS (
    SELECT *, CAST(payment_amount AS DOUBLE) AS a, CAST(project_profit_margin AS DOUBLE) AS b,
           profit_margin_percentage AS c
    FROM {{clean_payments}} AS t WHERE profit_margin_percentage IS NOT NULL
),
stats AS (
    SELECT COUNT(*) AS n, AVG(a) AS ma, AVG(b) AS mb, AVG(c) AS mc, STDDEV_SAMP(a) AS sa, STDDEV_SAMP(b) AS sb,
           STDDEV_SAMP(c) AS sc, CORR(a, b) AS ab, CORR(a, c) AS ac, CORR(b, c) AS bc
    FROM data
),
scores AS (
    SELECT data.*, stats.*, (a - ma) / sa AS x, (b - mb) / sb AS y, (c - mc) / sc AS z,
           1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS det
    FROM data, stats
)
SELECT payment_amount, customer_name, customer_segment, project_name, project_state, project_profit_margin,
       year, month, month_name, profit_margin_percentage,
       CASE WHEN n > 3 AND det > 1e-10 THEN SQRT((
           x * x * (1 - bc * bc) + y * y * (1 - ac * ac) + z * z * (1 - ab * ab)
           + 2 * x * y * (ac * bc - ab) + 2 * x * z * (ab * bc - ac) + 2 * y * z * (ab * ac - bc)) / det)
       END AS distance
FROM scores
