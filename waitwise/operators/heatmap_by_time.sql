-- The day heatmap as one row per time slot, with the waits of all rides of that park and date.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
dash AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'dashboard'),
cells AS (
    SELECT o.park_id, CAST(o.local_ts AS DATE) AS day, coalesce(d.canonical, o.ride_name) AS name,
           strftime(o.local_ts, '%H:00') AS label, CAST(round(avg(o.wait_time), 0) AS INTEGER) AS wait_time
    FROM obs o LEFT JOIN dash d ON d.alias = o.ride_name
    WHERE hour(o.local_ts) BETWEEN 8 AND 22 GROUP BY 1, 2, 3, 4
),
labels AS (SELECT DISTINCT park_id, day, label FROM cells),
names AS (SELECT DISTINCT park_id, day, name FROM cells)
SELECT l.park_id, l.day AS data_local, l.label,
       coalesce(list(n.name ORDER BY n.name) FILTER (n.name IS NOT NULL), []) AS rides,
       coalesce(list(CASE WHEN c.wait_time > 0 THEN c.wait_time END ORDER BY n.name) FILTER (n.name IS NOT NULL), []) AS waits
FROM labels l
JOIN names n ON n.park_id IS NOT DISTINCT FROM l.park_id AND n.day = l.day
LEFT JOIN cells c ON c.park_id IS NOT DISTINCT FROM l.park_id AND c.day = l.day AND c.label = l.label AND c.name = n.name
GROUP BY 1, 2, 3
