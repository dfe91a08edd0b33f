-- Fact rows with 0 <= wait_time <= 300.
SELECT park_id, park_name, land, ride_id, ride_name, wait_time, is_open, timestamp_utc, timezone FROM wait_history WHERE wait_time BETWEEN 0 AND 300
