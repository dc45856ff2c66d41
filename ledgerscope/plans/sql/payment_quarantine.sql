SELECT payment_key,
       CASE WHEN payment_key IS NULL THEN dim_customer_key ELSE customer_key END AS customer_key,
       CASE WHEN payment_amount IS NULL OR customer_name IS NULL OR customer_segment IS NULL
                 OR project_name IS NULL OR project_state IS NULL OR project_profit_margin IS NULL
                 OR year IS NULL OR month IS NULL OR month_name IS NULL THEN 'missing_value'
            ELSE 'placeholder' END AS reason
FROM {{star_join_wide}} AS s
WHERE payment_amount IS NULL OR customer_name IS NULL OR customer_segment IS NULL
   OR project_name IS NULL OR project_state IS NULL OR project_profit_margin IS NULL
   OR year IS NULL OR month IS NULL OR month_name IS NULL
   OR customer_name = 'N/A' OR customer_segment = 'N/A' OR project_name = 'N/A'
   OR project_state = 'N/A' OR month_name = 'N/A'
