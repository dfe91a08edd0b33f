-- Poll files whose name ends in a date in April 2026.
WITH f AS (
    SELECT DISTINCT source_file, regexp_extract(source_file, '_([^_/]*)\.csv$', 1) AS t FROM poll_lines
), d AS (
    SELECT source_file, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS file_date FROM f
)
SELECT source_file, file_date FROM d WHERE file_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
