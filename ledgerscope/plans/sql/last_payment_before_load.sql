WITH payments AS (
    SELECT DISTINCT f.lineage_key, c.source_customer_key, f.payment_key, d.full_date AS payment_date, f.payment_amount
    FROM fact_payment f
    JOIN dim_customer c ON c.customer_key = f.customer_key
    LEFT JOIN dim_date d ON d.date_key = f.payment_date_key
), loads AS (
    SELECT lineage_key, source_customer_key, count(DISTINCT payment_key) AS payment_count FROM payments GROUP BY ALL
), known AS (
    SELECT l.*, p.payment_key AS last_payment_key, p.payment_date AS last_payment_date, p.payment_amount AS last_payment_amount,
           row_number() OVER (PARTITION BY l.lineage_key, l.source_customer_key
                              ORDER BY p.payment_date DESC NULLS LAST, p.payment_key DESC) AS place
    FROM loads l
    LEFT JOIN payments p ON p.source_customer_key = l.source_customer_key AND p.lineage_key < l.lineage_key AND p.payment_date IS NOT NULL
)
SELECT * EXCLUDE (place) FROM known WHERE place = 1
