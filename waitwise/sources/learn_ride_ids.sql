-- Name -> id from export 2's pairs, the pair first seen latest winning, ties by the larger id.
WITH t AS (
    SELECT name, id,
           CASE WHEN last_updated_api IS NOT NULL THEN
                timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(trim(last_updated_api), '(Z|[+-]\d\d:?\d\d)$') THEN trim(last_updated_api)
                                              ELSE trim(last_updated_api) || 'Z' END AS TIMESTAMPTZ)) - INTERVAL 3 HOUR
           ELSE CASE WHEN regexp_full_match(data_local, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(data_local, '%Y-%m-%d') AS DATE) END
                + CASE WHEN regexp_full_match(trim(hora_local), '\d{2}:\d{2}') THEN TRY_CAST(trim(hora_local) || ':00' AS TIME)
                       WHEN regexp_full_match(trim(hora_local), '\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(trim(hora_local) AS TIME) END
           END AS seen
    FROM export_api WHERE id IS NOT NULL
), pairs AS (
    SELECT name, id, min(coalesce(seen, TIMESTAMP '0001-01-01 00:00:00')) AS first_seen FROM t GROUP BY 1, 2
)
SELECT name, CAST(id AS BIGINT) AS id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY first_seen DESC, id DESC) AS r FROM pairs
) WHERE r = 1
