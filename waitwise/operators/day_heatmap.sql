-- Rounded mean wait per park, local date, dashboard name, hour 8..22 and 60-minute bucket.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
dash AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'dashboard')
SELECT o.park_id, CAST(o.local_ts AS DATE) AS data_local, coalesce(d.canonical, o.ride_name) AS name,
       CAST(hour(o.local_ts) AS INTEGER) AS hour, CAST(minute(o.local_ts) // 60 * 60 AS INTEGER) AS minute_bucket,
       printf('%02d:%02d', hour(o.local_ts), minute(o.local_ts) // 60 * 60) AS label,
       CAST(round(avg(o.wait_time)) AS INTEGER) AS wait_time
FROM obs o LEFT JOIN dash d ON d.alias = o.ride_name
WHERE hour(o.local_ts) BETWEEN 8 AND 22
GROUP BY 1, 2, 3, 4, 5, 6
