SELECT k.*,
       CASE WHEN payment_amount <> 0
            THEN round_even(CAST(project_profit_margin AS DOUBLE) / CAST(payment_amount AS DOUBLE) * 100 * 100, 0) / 100
       END AS profit_margin_percentage
FROM (
    SELECT DISTINCT payment_amount, customer_name, customer_segment, project_name, project_state,
                    project_profit_margin, year, month, month_name
    FROM {{star_join_wide}} AS s
) AS k
WHERE payment_amount IS NOT NULL AND customer_name IS NOT NULL AND customer_segment IS NOT NULL
  AND project_name IS NOT NULL AND project_state IS NOT NULL AND project_profit_margin IS NOT NULL
  AND year IS NOT NULL AND month IS NOT NULL AND month_name IS NOT NULL
  AND customer_name <> 'N/A' AND customer_segment <> 'N/A' AND project_name <> 'N/A'
  AND project_state <> 'N/A' AND month_name <> 'N/A'
