-- Operating calendar dates given once, with times in microseconds and validity flags.
WITH once AS (
    SELECT park_id, date, any_value(park_open) AS park_open,
           any_value(CASE WHEN regexp_full_match(park_opening_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(park_opening_time AS TIME) END) AS o,
           any_value(CASE WHEN regexp_full_match(park_closing_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN CAST(park_closing_time AS TIME) END) AS c
    FROM operating_days GROUP BY park_id, date HAVING count(*) = 1
)
SELECT park_id, date, park_open,
       CAST(hour(o) * 3600 + minute(o) * 60 + second(o) AS BIGINT) * 1000000 AS opening_us,
       CAST(hour(c) * 3600 + minute(c) * 60 + second(c) AS BIGINT) * 1000000 AS closing_us,
       coalesce(park_open, false) AND o IS NOT NULL AND c IS NOT NULL AS valid,
       c < o AS overnight
FROM once
