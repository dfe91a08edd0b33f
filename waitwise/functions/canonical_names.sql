-- Stored ride names whose key is an upper-case alias replaced by the canonical spelling.
WITH k AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE rule_set = 'upper_keys')
SELECT n.ride_name, coalesce(k.canonical, n.ride_name) AS canonical
FROM (SELECT DISTINCT ride_name FROM wait_history) n LEFT JOIN k ON k.alias = trim(upper(strip_accents(n.ride_name)))
