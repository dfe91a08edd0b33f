-- Samples and rides per park and local date over each park's span, gaps flagged.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
per_day AS (
    SELECT park_id, CAST(local_ts AS DATE) AS d, count(*) AS samples, count(DISTINCT ride_id) AS rides
    FROM obs GROUP BY 1, 2
), spans AS (SELECT park_id, min(d) AS lo, max(d) AS hi FROM per_day GROUP BY 1),
spine AS (SELECT park_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans)
SELECT s.park_id, s.d AS data_local, CAST(coalesce(p.samples, 0) AS BIGINT) AS samples,
       CAST(coalesce(p.rides, 0) AS BIGINT) AS rides, p.samples IS NULL AS missing
FROM spine s LEFT JOIN per_day p ON p.park_id = s.park_id AND p.d = s.d
