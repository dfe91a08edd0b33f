-- Rounded mean positive wait per park and local date, with calendar parts.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
d AS (
    SELECT park_id, CAST(local_ts AS DATE) AS data_local, CAST(round(avg(wait_time)) AS INTEGER) AS wait_time
    FROM obs WHERE wait_time > 0 GROUP BY 1, 2
)
SELECT park_id, data_local, CAST(year(data_local) AS INTEGER) AS year, CAST(month(data_local) AS INTEGER) AS month,
       CAST(day(data_local) AS INTEGER) AS day, strftime(data_local, '%A') AS day_of_week,
       CAST(CASE WHEN month(data_local) = 1 AND weekofyear(data_local) > 50 THEN 0 ELSE weekofyear(data_local) END AS INTEGER) AS week_of_year,
       wait_time
FROM d
