-- Stored ride names replaced wholly by the first contained fix key, by priority.
WITH n AS (SELECT DISTINCT ride_name FROM wait_history),
r AS (SELECT alias, canonical, priority FROM name_aliases WHERE rule_set = 'contains_fix'),
hit AS (
    SELECT n.ride_name, arg_min(r.canonical, r.priority) AS fixed
    FROM n JOIN r ON contains(upper(n.ride_name), r.alias) GROUP BY n.ride_name
)
SELECT n.ride_name, coalesce(hit.fixed, n.ride_name) AS fixed FROM n LEFT JOIN hit USING (ride_name)
