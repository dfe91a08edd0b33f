-- Export 2 on the archive schema: exact upper-case aliases, API stamps shifted by -3 h.
WITH k AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'upper_keys'),
e AS (
    SELECT e.*, coalesce(k.canonical, e.name) AS cname,
           timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(trim(last_updated_api), '(Z|[+-]\d\d:?\d\d)$') THEN trim(last_updated_api)
                                         ELSE trim(last_updated_api) || 'Z' END AS TIMESTAMPTZ)) - INTERVAL 3 HOUR AS wall
    FROM export_api e LEFT JOIN k ON k.alias = e.name
)
SELECT id, cname AS name, wait_time,
       CASE WHEN last_updated_api IS NOT NULL THEN CAST(wall AS DATE)
            WHEN regexp_full_match(data_local, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_local, '%Y-%m-%d') AS DATE) END AS data_local,
       CASE WHEN last_updated_api IS NOT NULL THEN strftime(wall, '%H:%M:%S') ELSE hora_local END AS hora_local
FROM e
