-- The last week each archive month dominates, with its upper-case Portuguese name.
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
)
SELECT year, month, max(week) AS week,
       list_extract(['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO', 'JULHO', 'AGOSTO', 'SETEMBRO',
                     'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO'], month) AS name
FROM wm GROUP BY year, month
