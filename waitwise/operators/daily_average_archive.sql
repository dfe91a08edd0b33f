-- Mean positive wait per archive date, rounded half to even.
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
)
SELECT data_local, CAST(year(data_local) AS INTEGER) AS year, CAST(month(data_local) AS INTEGER) AS month,
       CAST(day(data_local) AS INTEGER) AS day, wait_time
FROM daily
