-- Export 1 on the archive schema: the four export rides matched by normalised name, always open.
WITH k AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'export_keys'),
e AS (
    SELECT e.*, k.canonical,
           coalesce(
               CASE WHEN regexp_full_match(trim(date_time), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(trim(date_time) AS TIMESTAMP) END,
               CASE WHEN regexp_full_match(trim(date_time), '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(trim(date_time), '%d/%m/%Y %H:%M') END
           ) AS wall
    FROM export_named e JOIN k ON k.alias = trim(upper(strip_accents(coalesce(e.ride, ''))))
)
SELECT a.ride_id AS id, e.canonical AS name, true AS is_open, e.wait_time, CAST(e.wall AS DATE) AS data_local,
       strftime(e.wall, '%H:%M:%S') AS hora_local
FROM e LEFT JOIN attractions a ON a.park_id = 319 AND a.ride_name = e.canonical
WHERE e.wall IS NOT NULL
