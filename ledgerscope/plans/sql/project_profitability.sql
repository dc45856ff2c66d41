WITH payments AS (
    SELECT (SELECT ANY_VALUE(source_project_key) FROM dim_project p WHERE p.project_key = r.project_key) AS source_project_key,
           payment_amount
    FROM {{reconciled_payments}} AS r
),
totals AS (
    SELECT source_project_key, COUNT(*) AS payment_count, CAST(SUM(payment_amount) AS DECIMAL(28, 2)) AS total_paid
    FROM payments GROUP BY source_project_key
),
latest AS (
    SELECT * FROM dim_project
    QUALIFY ROW_NUMBER() OVER (PARTITION BY source_project_key ORDER BY valid_from DESC, project_key DESC) = 1
)
SELECT l.source_project_key, l.project_state, COALESCE(t.payment_count, 0) AS payment_count, t.total_paid,
       l.project_profit_margin,
       CASE WHEN t.total_paid <> 0
            THEN round_even(CAST(l.project_profit_margin AS DOUBLE) / CAST(t.total_paid AS DOUBLE) * 100 * 100, 0) / 100
       END AS profit_margin_percentage
FROM latest l FULL JOIN totals t ON l.source_project_key = t.source_project_key
