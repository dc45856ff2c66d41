SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(project_state) = 0 THEN 'project_state' END,
                 CASE WHEN grouping(customer_segment) = 0 THEN 'customer_segment' END) AS level,
       year, month, project_state, customer_segment, count(*) AS payment_count,
       sum(payment_amount) AS amount_total, sum(project_profit_margin) AS profit_margin
FROM fact_payment f
LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
LEFT JOIN dim_project p ON p.project_key = f.project_key
LEFT JOIN dim_date d ON d.date_key = f.payment_date_key
GROUP BY CUBE (year, month, project_state, customer_segment)
