SELECT DISTINCT f.payment_key, d.full_date AS payment_date, l.load_started,
       CAST(DATE_DIFF('day', d.full_date, CAST(l.load_started AS DATE)) AS INTEGER) AS lag_days
FROM fact_payment f
JOIN etl_lineage l ON f.lineage_key = l.lineage_key
JOIN dim_date d ON f.payment_date_key = d.date_key
WHERE d.full_date IS NOT NULL AND l.load_started IS NOT NULL
  AND DATE_DIFF('day', d.full_date, CAST(l.load_started AS DATE)) > 2
