SELECT * FROM {{payment_quarantine}} AS q WHERE payment_key IS NOT NULL
