-- Unbroken runs of stopped samples per ride and local date, inside opening hours.
WITH cal AS (
    SELECT park_id AS p, date AS d, any_value(park_open) AS is_open_day,
           any_value(CASE WHEN regexp_full_match(park_opening_time, '\d\d:\d\d:\d\d') THEN try_cast(park_opening_time AS TIME) END) AS opens,
           any_value(CASE WHEN regexp_full_match(park_closing_time, '\d\d:\d\d:\d\d') THEN try_cast(park_closing_time AS TIME) END) AS closes
    FROM operating_days GROUP BY 1, 2 HAVING count(*) = 1
),
obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
samples AS (
    SELECT park_id, ride_id, CAST(local_ts AS DATE) AS day, date_trunc('second', timestamp_utc) AS t,
           bool_and(coalesce(NOT is_open, false) OR coalesce(wait_time <= 0, true)) AS stopped
    FROM obs LEFT JOIN cal ON p = park_id AND d = CAST(local_ts AS DATE)
    WHERE CASE WHEN park_id IN (SELECT park_id FROM operating_days WHERE park_id IS NOT NULL)
               THEN is_open_day AND CAST(local_ts AS TIME) BETWEEN opens AND closes
               ELSE hour(local_ts) BETWEEN 8 AND 22 END
    GROUP BY ALL
),
marked AS (
    SELECT *, min(CASE WHEN NOT stopped THEN t END) OVER (
        PARTITION BY park_id, ride_id, day ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS resumed
    FROM samples
)
SELECT park_id, ride_id, day AS data_local, min(t) AS started_utc, max(t) AS last_stopped_utc,
       resumed AS resumed_utc, count(*) AS samples
FROM marked WHERE stopped GROUP BY park_id, ride_id, day, resumed
