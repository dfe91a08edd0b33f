-- The three busiest hours of each ride's hourly profile; rides with fewer hours get none.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
dash AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'dashboard'),
profile AS (
    SELECT o.park_id, coalesce(d.canonical, o.ride_name) AS name, CAST(hour(o.local_ts) AS INTEGER) AS hour,
           avg(o.wait_time) AS wait_time
    FROM obs o LEFT JOIN dash d ON d.alias = o.ride_name
    WHERE o.wait_time > 0 AND hour(o.local_ts) BETWEEN 8 AND 22
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY park_id, name ORDER BY wait_time DESC, hour) AS rank,
           count(*) OVER (PARTITION BY park_id, name) AS hours
    FROM profile
)
SELECT park_id, name, CAST(rank AS INTEGER) AS rank, hour, wait_time FROM ranked WHERE hours >= 3 AND rank <= 3
