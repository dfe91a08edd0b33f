-- Fact rows at local hours 8..22 in each park's zone, with the local wall time.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
)
SELECT park_id, park_name, land, ride_id, ride_name, wait_time, is_open, timestamp_utc, timezone, local_ts FROM obs WHERE hour(local_ts) BETWEEN 8 AND 22
