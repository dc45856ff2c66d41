SELECT c.*
FROM {{clean_payments}} AS c, {{margin_percentage_fences}} AS f
WHERE c.profit_margin_percentage < f.lower_fence OR c.profit_margin_percentage > f.upper_fence
