-- Portuguese month and weekday names and calendar cell texts of each daily average.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
d AS (
    SELECT park_id, CAST(local_ts AS DATE) AS data_local, CAST(round(avg(wait_time)) AS INTEGER) AS wait_time
    FROM obs WHERE wait_time > 0 GROUP BY 1, 2
)
SELECT park_id, data_local,
       list_extract(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
                     'Outubro', 'Novembro', 'Dezembro'], month(data_local)) AS month_name,
       list_extract(['Seg', 'Ter', 'Qua', 'Qui', 'Sex', 'Sáb', 'Dom'], isodow(data_local)) AS weekday_label,
       lpad(CAST(day(data_local) AS VARCHAR), 2, '0') AS day_text,
       CAST(wait_time AS VARCHAR) || 'm' AS wait_text,
       printf('%d/%d', day(data_local), month(data_local)) AS year_text
FROM d
