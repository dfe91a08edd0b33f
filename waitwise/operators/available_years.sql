-- Local years with a daily average per park; the latest is the default.
WITH obs AS (
    SELECT w.*, timezone(coalesce(v.timezone, 'UTC'), w.timestamp_utc) AS local_ts
    FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
),
y AS (SELECT DISTINCT park_id, CAST(year(local_ts) AS INTEGER) AS year FROM obs WHERE wait_time > 0)
SELECT park_id, year, year = max(year) OVER (PARTITION BY park_id) AS is_latest FROM y
