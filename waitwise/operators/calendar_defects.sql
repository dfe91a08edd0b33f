-- The first defect of each calendar date, and the stored samples it costs.
WITH sampled AS (
    SELECT w.park_id, CAST(timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS DATE) AS date, count(*) AS samples
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
    WHERE w.park_id IN (SELECT park_id FROM operating_days) GROUP BY ALL
),
span AS (SELECT park_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM operating_days GROUP BY park_id),
dates AS (SELECT park_id, CAST(date AS DATE) AS date FROM span UNION SELECT park_id, date FROM sampled),
given AS (
    SELECT park_id, date, count(*) AS n, any_value(park_open) AS is_open,
           any_value(CASE WHEN regexp_full_match(park_opening_time, '\d\d:\d\d:\d\d') THEN try_cast(park_opening_time AS TIME) END) AS opens,
           any_value(CASE WHEN regexp_full_match(park_closing_time, '\d\d:\d\d:\d\d') THEN try_cast(park_closing_time AS TIME) END) AS closes
    FROM operating_days GROUP BY ALL
)
SELECT park_id, date,
       CASE WHEN n IS NULL THEN 'missing' WHEN n > 1 THEN 'repeated' WHEN is_open IS NULL THEN 'no flag'
            WHEN is_open AND (opens IS NULL OR closes IS NULL) THEN 'no times' WHEN is_open AND closes < opens THEN 'overnight' END AS defect,
       coalesce(n, 0) AS calendar_rows, coalesce(samples, 0) AS samples
FROM dates LEFT JOIN given USING (park_id, date) LEFT JOIN sampled USING (park_id, date)
WHERE defect IS NOT NULL
