-- The first sample of each minute, with known names, inside known opening hours and the wait range.
WITH first AS (
    SELECT * EXCLUDE (r) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY park_id, ride_id, date_trunc('minute', timestamp_utc)
            ORDER BY timestamp_utc, wait_time IS NULL, wait_time, ride_name,
                     park_name NULLS FIRST, land NULLS FIRST, is_open NULLS FIRST, timezone NULLS FIRST) AS r
        FROM wait_history
    ) WHERE r = 1 AND wait_time BETWEEN 0 AND 300
),
cal AS (
    SELECT park_id, date, any_value(park_open) AS is_open_day,
           any_value(CASE WHEN regexp_full_match(park_opening_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(park_opening_time AS TIME) END) AS opens,
           any_value(CASE WHEN regexp_full_match(park_closing_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(park_closing_time AS TIME) END) AS closes
    FROM operating_days GROUP BY ALL HAVING count(*) = 1
),
placed AS (
    SELECT f.*, v.park_name AS venue_name, coalesce(v.timezone, 'UTC') AS zone, timezone(coalesce(v.timezone, 'UTC'), f.timestamp_utc) AS t
    FROM first f LEFT JOIN venues v ON v.park_id = f.park_id
)
SELECT p.park_id, coalesce(venue_name, p.park_name) AS park_name,
       coalesce(a.land, CASE WHEN p.park_id = 319 THEN 'Outros' ELSE 'N/A' END) AS land, p.ride_id,
       coalesce(a.ride_name, trim(p.ride_name)) AS ride_name, wait_time, wait_time > 0 AS is_open, timestamp_utc, zone AS timezone
FROM placed p LEFT JOIN attractions a ON a.ride_id = p.ride_id AND a.park_id = p.park_id
LEFT JOIN cal ON cal.park_id = p.park_id AND cal.date = CAST(t AS DATE)
WHERE (p.park_id <> 319 OR p.ride_id IN (SELECT ride_id FROM attractions WHERE list_contains(allow_lists, 'clean')))
  AND (p.park_id NOT IN (SELECT park_id FROM operating_days) OR (is_open_day AND CAST(t AS TIME) BETWEEN opens AND closes))
