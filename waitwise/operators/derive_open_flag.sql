-- Fact rows with zero waits closing the ride.
SELECT park_id, park_name, land, ride_id, ride_name, wait_time,
       CASE WHEN wait_time = 0 THEN false ELSE is_open END AS is_open, timestamp_utc, timezone
FROM wait_history
