-- Daily archive waits scaled between p5 and p95, with extreme and highlighted flags.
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
p AS (SELECT quantile_cont(wait_time, 0.05) AS p5, quantile_cont(wait_time, 0.90) AS p90, quantile_cont(wait_time, 0.95) AS p95 FROM daily)
SELECT data_local, wait_time,
       (least(greatest(CAST(wait_time AS DOUBLE), p5), p95) - p5) / nullif(p95 - p5, 0) AS score,
       wait_time > p95 AS extreme, (wait_time > p90 OR wait_time < 17) AS highlighted
FROM daily, p
