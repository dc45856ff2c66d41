SELECT source_key, payment_key, customer_key, project_key, payment_date_key, payment_amount, lineage_key, loaded_rows
FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY source_key) AS loaded_rows,
           ROW_NUMBER() OVER (PARTITION BY source_key ORDER BY lineage_key DESC, payment_key DESC) AS place
    FROM fact_payment
) AS r
WHERE place = 1
