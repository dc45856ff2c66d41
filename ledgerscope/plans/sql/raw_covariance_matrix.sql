WITH c AS (
    SELECT CAST(payment_amount AS DOUBLE) AS a, CAST(project_profit_margin AS DOUBLE) AS m,
           profit_margin_percentage AS p
    FROM {{clean_payments}} AS t
    WHERE payment_amount IS NOT NULL AND project_profit_margin IS NOT NULL
      AND profit_margin_percentage IS NOT NULL
)
SELECT 'payment_amount' AS row_var, 'payment_amount' AS col_var, COVAR_SAMP(a, a) AS value FROM c
UNION ALL SELECT 'payment_amount', 'project_profit_margin', COVAR_SAMP(a, m) FROM c
UNION ALL SELECT 'payment_amount', 'profit_margin_percentage', COVAR_SAMP(a, p) FROM c
UNION ALL SELECT 'project_profit_margin', 'payment_amount', COVAR_SAMP(m, a) FROM c
UNION ALL SELECT 'project_profit_margin', 'project_profit_margin', COVAR_SAMP(m, m) FROM c
UNION ALL SELECT 'project_profit_margin', 'profit_margin_percentage', COVAR_SAMP(m, p) FROM c
UNION ALL SELECT 'profit_margin_percentage', 'payment_amount', COVAR_SAMP(p, a) FROM c
UNION ALL SELECT 'profit_margin_percentage', 'project_profit_margin', COVAR_SAMP(p, m) FROM c
UNION ALL SELECT 'profit_margin_percentage', 'profit_margin_percentage', COVAR_SAMP(p, p) FROM c
