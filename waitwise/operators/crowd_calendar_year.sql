-- The archive year calendar: grid cells with scores, flags and month labels.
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
counts AS (
    SELECT CAST(year(data_local) AS INTEGER) AS year, CAST(strftime(data_local, '%W') AS INTEGER) AS week,
           CAST(month(data_local) AS INTEGER) AS month, count(*) AS n
    FROM daily GROUP BY 1, 2, 3
), wm AS (
    SELECT year, week, month FROM (
        SELECT *, row_number() OVER (PARTITION BY year, week ORDER BY n DESC, month) AS r FROM counts
    ) WHERE r = 1
),
p AS (SELECT quantile_cont(wait_time, 0.05) AS p5, quantile_cont(wait_time, 0.90) AS p90, quantile_cont(wait_time, 0.95) AS p95 FROM daily),
scores AS (
    SELECT data_local, (least(greatest(CAST(wait_time AS DOUBLE), p5), p95) - p5) / nullif(p95 - p5, 0) AS score,
           wait_time > p95 AS extreme, (wait_time > p90 OR wait_time < 17) AS highlighted
    FROM daily, p
), anchors AS (
    SELECT year, max(week) AS week, 0 AS weekday,
           list_extract(['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO', 'JULHO', 'AGOSTO', 'SETEMBRO',
                         'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO'], month) AS month_label
    FROM wm GROUP BY year, month
), cells AS (
    SELECT CAST(year(data_local) AS INTEGER) AS year, CAST(strftime(data_local, '%W') AS INTEGER) AS week,
           CAST(isodow(data_local) - 1 AS INTEGER) AS weekday, data_local, wait_time,
           printf('%d/%d', day(data_local), month(data_local)) AS text
    FROM daily
), weeks AS (SELECT DISTINCT year, week FROM cells),
spine AS (SELECT year, week, CAST(k AS INTEGER) AS weekday FROM weeks, range(0, 7) u(k))
SELECT s.year, s.week, s.weekday, c.data_local, c.wait_time, c.text, sc.score, sc.extreme, sc.highlighted, a.month_label
FROM spine s
LEFT JOIN cells c USING (year, week, weekday)
LEFT JOIN scores sc ON sc.data_local = c.data_local
LEFT JOIN anchors a ON a.year = s.year AND a.week = s.week AND a.weekday = s.weekday
