-- Export 3 names after aliases, resolved to ids by exact then accent-free name.
WITH alias AS (
    SELECT alias, arg_min(canonical, CASE rule_set WHEN 'upper_keys' THEN 1 ELSE 2 END * 1000 + priority) AS canonical
    FROM name_aliases WHERE rule_set IN ('upper_keys', 'raw_keys') GROUP BY alias
), rides AS (SELECT ride_id, ride_name FROM attractions WHERE list_contains(allow_lists, 'clean')),
exact AS (SELECT ride_name, max(ride_id) AS id FROM rides GROUP BY 1),
loose AS (SELECT strip_accents(ride_name) AS k, max(ride_id) AS id FROM rides GROUP BY 1),
names AS (
    SELECT n.ride_name, coalesce(a.canonical, n.ride_name) AS name
    FROM (SELECT DISTINCT ride_name FROM export_split) n LEFT JOIN alias a ON a.alias = n.ride_name
), resolved AS (
    SELECT n.ride_name, n.name, coalesce(x.id, l.id) AS id
    FROM names n LEFT JOIN exact x ON x.ride_name = n.name LEFT JOIN loose l ON l.k = strip_accents(n.name)
)
SELECT ride_name, name, id FROM resolved
