WITH q AS (
    SELECT COUNT(profit_margin_percentage) AS n,
           QUANTILE_CONT(profit_margin_percentage, 0.25) AS q1,
           QUANTILE_CONT(profit_margin_percentage, 0.75) AS q3
    FROM {{clean_payments}} AS c
)
SELECT n, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
