-- Archive ids read as numbers and truncated; missing ids become 0.
SELECT source_file, id, coalesce(CAST(trunc(TRY_CAST(trim(id) AS DOUBLE)) AS BIGINT), 0) AS ride_id, name, wait_time, data_local, hora_local FROM archive_rows
