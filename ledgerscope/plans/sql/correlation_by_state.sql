WITH w AS (
    SELECT project_state AS g, CAST(payment_amount AS DOUBLE) AS a,
           CAST(project_profit_margin AS DOUBLE) AS m, profit_margin_percentage AS p
    FROM {{winsorized_payments}} AS t
    WHERE payment_amount IS NOT NULL AND project_profit_margin IS NOT NULL
      AND profit_margin_percentage IS NOT NULL
),
s AS (
    SELECT g, COUNT(*) AS n, AVG(a) AS ma, AVG(m) AS mm, AVG(p) AS mp,
           CASE WHEN STDDEV_POP(a) = 0 THEN 1.0 ELSE STDDEV_POP(a) END AS sa,
           CASE WHEN STDDEV_POP(m) = 0 THEN 1.0 ELSE STDDEV_POP(m) END AS sm,
           CASE WHEN STDDEV_POP(p) = 0 THEN 1.0 ELSE STDDEV_POP(p) END AS sp
    FROM w GROUP BY g
),
z AS (SELECT w.g, (a - ma) / sa AS za, (m - mm) / sm AS zm, (p - mp) / sp AS zp FROM w JOIN s USING (g)),
sums AS (
    SELECT g, SUM(za * za) AS aa, SUM(za * zm) AS am, SUM(za * zp) AS ap, SUM(zm * zm) AS mm2,
           SUM(zm * zp) AS mp2, SUM(zp * zp) AS pp
    FROM z GROUP BY g
),
cells AS (
    SELECT g, 'payment_amount' AS row_var, 'payment_amount' AS col_var, aa AS v FROM sums
    UNION ALL SELECT g, 'payment_amount', 'project_profit_margin', am FROM sums
    UNION ALL SELECT g, 'payment_amount', 'profit_margin_percentage', ap FROM sums
    UNION ALL SELECT g, 'project_profit_margin', 'payment_amount', am FROM sums
    UNION ALL SELECT g, 'project_profit_margin', 'project_profit_margin', mm2 FROM sums
    UNION ALL SELECT g, 'project_profit_margin', 'profit_margin_percentage', mp2 FROM sums
    UNION ALL SELECT g, 'profit_margin_percentage', 'payment_amount', ap FROM sums
    UNION ALL SELECT g, 'profit_margin_percentage', 'project_profit_margin', mp2 FROM sums
    UNION ALL SELECT g, 'profit_margin_percentage', 'profit_margin_percentage', pp FROM sums
)
SELECT cells.g AS project_state, row_var, col_var, s.n,
       CASE WHEN s.n >= 2 THEN v / (s.n - 1) END AS value
FROM cells JOIN s USING (g)
