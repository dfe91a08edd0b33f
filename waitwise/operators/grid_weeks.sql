-- Adjusted ISO week, Monday-based week of year and of month per park and local date.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
d AS (SELECT DISTINCT park_id, CAST(local_ts AS DATE) AS local_date FROM obs)
SELECT park_id, local_date,
       CAST(CASE WHEN month(local_date) = 1 AND weekofyear(local_date) > 50 THEN 0 ELSE weekofyear(local_date) END AS INTEGER) AS iso_week,
       CAST(strftime(local_date, '%W') AS INTEGER) AS year_week,
       CAST((day(local_date) + isodow(date_trunc('month', local_date)) - 1 - 1) // 7 AS INTEGER) AS month_week
FROM d
