SELECT * FROM {{customer_payment_totals}} AS q WHERE payment_count > 0
