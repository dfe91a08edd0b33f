-- Home-park rows with the ride's land, 'Outros' when none.
SELECT w.ride_id, w.timestamp_utc, w.wait_time, w.land, coalesce(a.land, 'Outros') AS land_resolved
FROM wait_history w LEFT JOIN attractions a ON a.ride_id = w.ride_id
WHERE w.park_id = 319
