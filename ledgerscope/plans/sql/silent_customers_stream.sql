WITH paid AS (
    SELECT c.source_customer_key, max(d.full_date) AS last_payment_date
    FROM fact_payment f
    JOIN dim_customer c ON c.customer_key = f.customer_key
    JOIN dim_date d ON d.date_key = f.payment_date_key
    WHERE d.full_date IS NOT NULL
    GROUP BY 1
)
SELECT *, (SELECT max(last_payment_date) FROM paid) - last_payment_date AS silent_days
FROM paid WHERE silent_days > 180
