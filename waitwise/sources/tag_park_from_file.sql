-- Each non-home poll file's park: the lowest-priority slug contained in its base name.
WITH tagged AS (
    SELECT source_file, arg_min(v.park_id, v.priority) AS park_id, arg_min(v.park_name, v.priority) AS park_name,
           arg_min(v.timezone, v.priority) AS timezone, arg_min(v.slug, v.priority) AS slug
    FROM (SELECT DISTINCT source_file, lower(regexp_extract(source_file, '[^/]*$', 0)) AS base FROM poll_lines) f
    JOIN venues v ON contains(f.base, v.slug)
    WHERE NOT contains(f.base, 'carambola')
    GROUP BY source_file
)
SELECT source_file, park_id, park_name, timezone FROM tagged
