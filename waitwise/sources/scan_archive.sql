-- Archive rows with folder year, file month, ride id and parsed local date and time.
WITH a AS (SELECT *, CASE
            WHEN regexp_full_match(trim(data_local), '\d{4}-\d{2}-\d{2}( 00:00:00)?') THEN CAST(try_strptime(left(trim(data_local), 10), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(data_local), '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(trim(data_local), '%d/%m/%Y') AS DATE)
        END AS d, CASE
            WHEN regexp_full_match(trim(hora_local), '\d{2}:\d{2}') THEN TRY_CAST(trim(hora_local) || ':00' AS TIME)
            WHEN regexp_full_match(trim(hora_local), '\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(trim(hora_local) AS TIME)
        END AS tm FROM archive_rows)
SELECT source_file, regexp_extract(source_file, '([^/]+)/[^/]+$', 1) AS year_file,
       regexp_extract(source_file, '([^/]+?)(\.[^./]*)?$', 1) AS month_file,
       CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS BIGINT) AS ride_id, name, is_open, wait_time, d AS local_date,
       CAST((hour(tm) * 3600 + minute(tm) * 60) AS BIGINT) * 1000000 + microsecond(tm) AS local_time_us
FROM a
