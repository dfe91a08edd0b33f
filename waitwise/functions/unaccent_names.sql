-- Every stored ride name without accents, case kept.
SELECT ride_name, strip_accents(ride_name) AS unaccented FROM (SELECT DISTINCT ride_name FROM wait_history)
