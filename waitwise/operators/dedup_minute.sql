-- First sample per park, ride and UTC minute.
SELECT park_id, park_name, land, ride_id, ride_name, wait_time, is_open, timestamp_utc, timezone FROM (
    SELECT *, row_number() OVER (
        PARTITION BY park_id, ride_id, date_trunc('minute', timestamp_utc)
        ORDER BY timestamp_utc, wait_time IS NULL, wait_time, ride_name,
                 park_name NULLS FIRST, land NULLS FIRST, is_open NULLS FIRST, timezone NULLS FIRST) AS r
    FROM wait_history
) WHERE r = 1
