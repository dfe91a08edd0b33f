-- Sound calendar rows as given; all other dates judged by the samples.
WITH obs AS (
    SELECT w.park_id, w.wait_time, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS t
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
seen AS (
    SELECT park_id, CAST(t AS DATE) AS date, min(CAST(t AS TIME)) FILTER (wait_time BETWEEN 1 AND 300) AS a, max(CAST(t AS TIME)) FILTER (wait_time BETWEEN 1 AND 300) AS b
    FROM obs GROUP BY ALL
),
both_sides AS (SELECT park_id, date FROM operating_days UNION SELECT park_id, date FROM seen),
dates AS (
    SELECT park_id, CAST(d AS DATE) AS date FROM (SELECT park_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM both_sides GROUP BY park_id)
),
sound AS (
    SELECT park_id, date, any_value(park_open) AS park_open, any_value(park_opening_time) AS o, any_value(park_closing_time) AS c, true AS sound
    FROM operating_days GROUP BY ALL
    HAVING count(*) = 1 AND (any_value(park_open) = false OR (any_value(park_open)
        AND regexp_full_match(o, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND regexp_full_match(c, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND c >= o))
)
SELECT park_id, date,
       CASE WHEN sound THEN park_open WHEN seen.date IS NOT NULL THEN a IS NOT NULL END AS park_open,
       CASE WHEN sound THEN o ELSE left(CAST(a AS VARCHAR), 8) END AS park_opening_time,
       CASE WHEN sound THEN c ELSE left(CAST(b AS VARCHAR), 8) END AS park_closing_time,
       CASE WHEN sound THEN 'calendar' WHEN seen.date IS NOT NULL THEN 'samples' ELSE 'unknown' END AS source
FROM dates LEFT JOIN sound USING (park_id, date) LEFT JOIN seen USING (park_id, date)
