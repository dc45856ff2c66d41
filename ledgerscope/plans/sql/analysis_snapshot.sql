WITH c AS (SELECT * FROM {{clean_payments}} AS t),
f AS (SELECT * FROM {{margin_percentage_fences}} AS t),
ranked AS (
    SELECT profit_margin_percentage AS v, ROW_NUMBER() OVER (ORDER BY profit_margin_percentage) AS rn,
           COUNT(*) OVER () AS n
    FROM c WHERE profit_margin_percentage IS NOT NULL
),
b AS (
    SELECT MAX(CASE WHEN rn = n // 20 + 1 THEN v END) AS winsor_low,
           MAX(CASE WHEN rn = n - n // 20 THEN v END) AS winsor_high
    FROM ranked
)
SELECT (SELECT COUNT(*) FROM c) AS clean_rows, f.q1, f.q3, f.lower_fence, f.upper_fence,
       (SELECT COUNT(*) FROM c WHERE profit_margin_percentage < f.lower_fence
                                  OR profit_margin_percentage > f.upper_fence) AS outlier_count,
       b.winsor_low, b.winsor_high
FROM f, b
