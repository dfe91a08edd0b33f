-- Fact rows of rides on the 'clean' allow-list.
SELECT park_id, park_name, land, ride_id, ride_name, wait_time, is_open, timestamp_utc, timezone FROM wait_history
WHERE ride_id IN (SELECT ride_id FROM attractions WHERE list_contains(allow_lists, 'clean'))
