SELECT payment_amount, customer_name, customer_segment, project_name, project_state,
       project_profit_margin, year, month, month_name, COUNT(*) AS occurrences
FROM {{star_join_wide}} AS s
GROUP BY payment_amount, customer_name, customer_segment, project_name, project_state,
         project_profit_margin, year, month, month_name
HAVING COUNT(*) > 1
