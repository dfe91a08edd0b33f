-- Home-park rows on open days given once in the calendar.
WITH cal AS (
    SELECT date, any_value(park_open) AS park_open,
           any_value(CASE WHEN regexp_full_match(park_opening_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(park_opening_time AS TIME) END) AS opening,
           any_value(CASE WHEN regexp_full_match(park_closing_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(park_closing_time AS TIME) END) AS closing
    FROM operating_days WHERE park_id = 319 GROUP BY date HAVING count(*) = 1
),
rows AS (SELECT *, CAST(timezone('America/Sao_Paulo', timestamp_utc) AS DATE) AS d FROM wait_history WHERE park_id = 319)
SELECT park_id, park_name, land, ride_id, ride_name, wait_time, is_open, timestamp_utc, timezone FROM rows JOIN cal ON cal.date = rows.d WHERE cal.park_open
