WITH joined AS (
    SELECT make_date(d.year, d.month, 1) AS start, date_trunc('month', l.load_started)::DATE AS load_month,
           coalesce(p.project_profit_margin, 0) AS margin
    FROM fact_payment f
    JOIN dim_project p ON p.project_key = f.project_key AND p.project_state = 'Entregado'
    JOIN dim_date d ON d.date_key = f.payment_date_key AND d.year <> 0
    JOIN etl_lineage l ON l.lineage_key = f.lineage_key
    LEFT JOIN dim_customer c ON c.customer_key = f.customer_key
), closing AS (
    SELECT (max(load_month) - INTERVAL 1 MONTH)::DATE AS closing FROM joined
), closed AS (
    SELECT start, greatest(0, datediff('month', start, load_month)) AS delay, datediff('month', start, closing) AS age, margin
    FROM joined, closing WHERE start <= closing AND load_month <= closing
), months AS (
    SELECT DISTINCT start, age FROM closed
), grown AS (
    SELECT m.start, m.age, n.delay,
           coalesce((SELECT sum(c.margin) FROM closed c WHERE c.start = m.start AND c.delay <= n.delay), 0) AS margin
    FROM months m, (SELECT unnest(range(0, 1 + (SELECT max(age) FROM months))) AS delay) n
    WHERE n.delay <= m.age
), growth AS (
    SELECT a.delay, CASE WHEN sum(a.margin) = 0 THEN 1 ELSE sum(b.margin)::DOUBLE / sum(a.margin)::DOUBLE END AS growth
    FROM grown a JOIN grown b ON b.start = a.start AND b.delay = a.delay + 1 GROUP BY a.delay
)
SELECT year(start)::INT AS year, month(start)::INT AS month, margin AS margin_so_far,
       margin::DOUBLE * coalesce((SELECT product(growth) FROM growth g WHERE g.delay >= grown.age), 1) AS expected_margin
FROM grown WHERE delay = age
