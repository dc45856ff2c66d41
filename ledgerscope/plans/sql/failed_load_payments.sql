SELECT l.lineage_key, l.table_name, l.load_started, l.cutoff_time, COUNT(*) AS fact_rows,
       CAST(SUM(f.payment_amount) AS DECIMAL(28, 2)) AS amount_total
FROM etl_lineage l
JOIN fact_payment f ON f.lineage_key = l.lineage_key
WHERE NOT l.was_successful
GROUP BY l.lineage_key, l.table_name, l.load_started, l.cutoff_time
