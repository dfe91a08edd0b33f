-- Mean wait over all rides per park, local date and local minute.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
)
SELECT park_id, CAST(local_ts AS DATE) AS data_local, strftime(local_ts, '%H:%M') AS hhmm, avg(wait_time) AS wait_time
FROM obs GROUP BY 1, 2, 3
