WITH payments AS (
    SELECT r.source_key, c.source_customer_key AS customer, p.source_project_key AS project, d.full_date AS payment_date, r.payment_amount
    FROM {{reconciled_payments}} r
    LEFT JOIN (SELECT DISTINCT customer_key, source_customer_key FROM dim_customer) c ON c.customer_key = r.customer_key
    LEFT JOIN dim_project p ON p.project_key = r.project_key
    LEFT JOIN dim_date d ON d.date_key = r.payment_date_key
)
SELECT r.source_key, r.payment_date AS refund_date, r.payment_amount AS refund_amount,
       o.source_key AS origin_source_key, o.payment_date AS origin_date, o.payment_amount AS origin_amount
FROM payments r
LEFT JOIN payments o ON o.customer = r.customer AND o.project = r.project AND o.payment_date <= r.payment_date
                    AND o.payment_amount >= -r.payment_amount
WHERE r.payment_amount < 0
QUALIFY row_number() OVER (PARTITION BY r.source_key ORDER BY o.payment_date DESC NULLS LAST, o.source_key DESC) = 1
