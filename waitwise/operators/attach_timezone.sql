-- Every fact row with its park's venue zone, UTC when unknown.
SELECT w.park_id, w.ride_id, w.timestamp_utc, w.timezone, coalesce(v.timezone, 'UTC') AS zone
FROM wait_history w LEFT JOIN venues v ON v.park_id = w.park_id
