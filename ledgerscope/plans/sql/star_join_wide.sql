SELECT f.payment_key, f.customer_key, f.project_key, f.payment_date_key, f.payment_amount,
       f.lineage_key AS payment_lineage_key, f.source_key,
       c.customer_key AS dim_customer_key, c.source_customer_key, c.customer_name, c.customer_segment,
       c.valid_from AS customer_valid_from, c.valid_to AS customer_valid_to,
       c.lineage_key AS customer_lineage_key,
       p.project_key AS dim_project_key, p.source_project_key, p.project_name, p.project_state,
       p.project_profit_margin, p.valid_from AS project_valid_from, p.valid_to AS project_valid_to,
       p.lineage_key AS project_lineage_key,
       d.*
FROM fact_payment f
FULL JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_project p ON f.project_key = p.project_key
LEFT JOIN dim_date d ON f.payment_date_key = d.date_key
