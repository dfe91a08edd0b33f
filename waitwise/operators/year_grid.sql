-- Archive years as Monday-based weeks by weekday, only weeks with data.
WITH parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(trim(data_local), '\d{4}-\d{2}-\d{2}( 00:00:00)?') THEN CAST(try_strptime(left(trim(data_local), 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(data_local), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(data_local), '%d/%m/%Y') AS DATE)
        END AS local_date
    FROM archive_rows
), daily AS (
    SELECT local_date AS data_local, CAST(round_even(avg(wait_time), 0) AS INTEGER) AS wait_time
    FROM parsed WHERE local_date IS NOT NULL AND wait_time > 0 GROUP BY 1
),
cells AS (
    SELECT CAST(year(data_local) AS INTEGER) AS year, CAST(strftime(data_local, '%W') AS INTEGER) AS week,
           CAST(isodow(data_local) - 1 AS INTEGER) AS weekday, data_local, wait_time,
           printf('%d/%d', day(data_local), month(data_local)) AS text
    FROM daily
), weeks AS (SELECT DISTINCT year, week FROM cells),
spine AS (SELECT year, week, CAST(k AS INTEGER) AS weekday FROM weeks, range(0, 7) u(k))
SELECT s.year, s.week, s.weekday, c.data_local, c.wait_time, c.text
FROM spine s LEFT JOIN cells c USING (year, week, weekday)
