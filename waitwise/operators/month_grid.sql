-- Six-week by seven-day grid of each park-month with daily averages.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
d AS (
    SELECT park_id, CAST(local_ts AS DATE) AS data_local, CAST(round(avg(wait_time)) AS INTEGER) AS wait_time
    FROM obs WHERE wait_time > 0 GROUP BY 1, 2
), cells AS (
    SELECT park_id, CAST(year(data_local) AS INTEGER) AS year, CAST(month(data_local) AS INTEGER) AS month,
           CAST((day(data_local) + isodow(date_trunc('month', data_local)) - 1 - 1) // 7 AS INTEGER) AS week_of_month,
           CAST(isodow(data_local) - 1 AS INTEGER) AS weekday, CAST(day(data_local) AS INTEGER) AS day, wait_time
    FROM d
), months AS (SELECT DISTINCT park_id, year, month FROM cells),
spine AS (
    SELECT park_id, year, month, CAST(w AS INTEGER) AS week_of_month, CAST(k AS INTEGER) AS weekday
    FROM months, range(0, 6) t(w), range(0, 7) u(k)
)
SELECT s.park_id, s.year, s.month, s.week_of_month, s.weekday, c.day, c.wait_time
FROM spine s LEFT JOIN cells c USING (park_id, year, month, week_of_month, weekday)
