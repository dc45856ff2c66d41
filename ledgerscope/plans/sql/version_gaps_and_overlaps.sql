WITH versions AS (
    SELECT DISTINCT 'dim_customer' AS dimension, source_customer_key AS source_key, customer_key AS version, valid_from, valid_to FROM dim_customer
    UNION ALL
    SELECT DISTINCT 'dim_project', source_project_key, project_key, valid_from, valid_to FROM dim_project
), valid AS (
    SELECT dimension, source_key, valid_from, coalesce(valid_to, 'infinity'::TIMESTAMP) AS valid_to
    FROM versions WHERE valid_to IS NULL OR valid_to > valid_from
), moments AS (
    SELECT dimension, source_key, valid_from AS since FROM valid UNION SELECT dimension, source_key, valid_to FROM valid
), pieces AS (
    SELECT *, lead(since) OVER (PARTITION BY dimension, source_key ORDER BY since) AS until FROM moments
), found AS (
    SELECT p.dimension, p.source_key, p.since, p.until,
           (SELECT count(*) FROM valid v WHERE v.dimension = p.dimension AND v.source_key = p.source_key
            AND v.valid_from <= p.since AND v.valid_to > p.since) AS versions
    FROM pieces p WHERE p.until IS NOT NULL
), kinds AS (
    SELECT *, CASE versions WHEN 0 THEN 'gap' WHEN 1 THEN 'valid' ELSE 'overlap' END AS kind FROM found
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY dimension, source_key ORDER BY since)
            - row_number() OVER (PARTITION BY dimension, source_key, kind ORDER BY since) AS island FROM kinds
)
SELECT dimension, source_key, kind, min(since) AS period_from, nullif(max(until), 'infinity'::TIMESTAMP) AS period_to
FROM islands WHERE kind <> 'valid' GROUP BY dimension, source_key, kind, island
