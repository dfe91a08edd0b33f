-- Archive rows converted to UTC whose (ride, UTC second) is not yet stored for park 319.
WITH a AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(data_local), '\d{4}-\d{2}-\d{2}( 00:00:00)?') THEN CAST(try_strptime(left(trim(data_local), 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(data_local), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(data_local), '%d/%m/%Y') AS DATE)
        END AS d,
        CASE
            WHEN regexp_full_match(trim(hora_local), '\d{2}:\d{2}') THEN TRY_CAST(trim(hora_local) || ':00' AS TIME)
            WHEN regexp_full_match(trim(hora_local), '\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(trim(hora_local) AS TIME)
        END AS tm
    FROM archive_rows
), rows AS (
    SELECT source_file, coalesce(CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS BIGINT), 0) AS ride_id, name, is_open, wait_time,
           timezone('UTC', (d + tm) + INTERVAL 3 HOUR) AS timestamp_utc
    FROM a WHERE d IS NOT NULL AND tm IS NOT NULL
), stored AS (
    SELECT DISTINCT ride_id, date_trunc('second', timestamp_utc) AS sec FROM wait_history WHERE park_id = 319
)
SELECT r.* FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.ride_id = r.ride_id AND s.sec = date_trunc('second', r.timestamp_utc))
