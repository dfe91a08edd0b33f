-- Park 319's fact rows on local date 2025-03-15.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
)
SELECT park_id, park_name, land, ride_id, ride_name, wait_time, is_open, timestamp_utc, timezone, local_ts FROM obs WHERE park_id = 319 AND CAST(local_ts AS DATE) = DATE '2025-03-15'
