-- Fact rows with dashboard aliases applied by exact whole-name match.
SELECT w.park_id, w.ride_id, w.timestamp_utc, w.ride_name, coalesce(a.canonical, w.ride_name) AS name
FROM wait_history w
LEFT JOIN (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'dashboard') a ON a.alias = w.ride_name
