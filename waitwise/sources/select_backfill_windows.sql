-- Tagged poll files inside their park's backfill window.
WITH tagged AS (
    SELECT source_file, arg_min(v.park_id, v.priority) AS park_id, arg_min(v.park_name, v.priority) AS park_name,
           arg_min(v.timezone, v.priority) AS timezone, arg_min(v.slug, v.priority) AS slug
    FROM (SELECT DISTINCT source_file, lower(regexp_extract(source_file, '[^/]*$', 0)) AS base FROM poll_lines) f
    JOIN venues v ON contains(f.base, v.slug)
    WHERE NOT contains(f.base, 'carambola')
    GROUP BY source_file
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_extract(source_file, '_([^_/]*)\.csv$', 1), '\d{4}-\d{2}-\d{2}')
                   THEN CAST(try_strptime(regexp_extract(source_file, '_([^_/]*)\.csv$', 1), '%Y-%m-%d') AS DATE) END AS file_date
    FROM tagged
)
SELECT source_file, park_id, file_date FROM dated
WHERE file_date BETWEEN
    CASE slug WHEN 'cinema_world_hollywood' THEN DATE '2026-03-24' WHEN 'cinema_world_orlando' THEN DATE '2026-03-01'
              WHEN 'lunaria_studios_paris' THEN DATE '2026-03-01' ELSE DATE '2026-04-01' END
AND CASE slug WHEN 'cinema_world_hollywood' THEN DATE '2026-05-11' WHEN 'cinema_world_orlando' THEN DATE '2026-05-11'
              WHEN 'lunaria_studios_paris' THEN DATE '2026-05-11' ELSE DATE '2026-04-30' END
