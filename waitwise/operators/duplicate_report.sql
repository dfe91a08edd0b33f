-- Rows before and after per-minute deduplication, per park.
SELECT park_id, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(DISTINCT (ride_id, date_trunc('minute', timestamp_utc))) AS BIGINT) AS rows_after,
       CAST(count(*) - count(DISTINCT (ride_id, date_trunc('minute', timestamp_utc))) AS BIGINT) AS removed
FROM wait_history GROUP BY park_id
