-- Daily averages on the fixed 20-60 minute crowd scale with the nearest tick label.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
d AS (
    SELECT park_id, CAST(local_ts AS DATE) AS data_local, CAST(round(avg(wait_time)) AS INTEGER) AS wait_time
    FROM obs WHERE wait_time > 0 GROUP BY 1, 2
)
SELECT park_id, data_local, wait_time,
       (least(greatest(CAST(wait_time AS DOUBLE), 20.0), 60.0) - 20) / 40.0 AS level,
       list_extract(['Vazio', 'Tranquilo', 'Médio', 'Movimentado', 'Lotado'],
                    CAST(floor((least(greatest(CAST(wait_time AS DOUBLE), 20.0), 60.0) - 20) / 10 + 0.5) AS INTEGER) + 1) AS label
FROM d
