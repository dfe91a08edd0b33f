-- Mean positive wait per park, dashboard name and local hour 8..22.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
dash AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'dashboard')
SELECT o.park_id, coalesce(d.canonical, o.ride_name) AS name, CAST(hour(o.local_ts) AS INTEGER) AS hour,
       avg(o.wait_time) AS wait_time
FROM obs o LEFT JOIN dash d ON d.alias = o.ride_name
WHERE o.wait_time > 0 AND hour(o.local_ts) BETWEEN 8 AND 22
GROUP BY 1, 2, 3
