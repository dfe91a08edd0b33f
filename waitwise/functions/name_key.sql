-- Matching key of every stored ride name: accents removed, upper case, trimmed.
SELECT ride_name, trim(upper(strip_accents(ride_name))) AS name_key FROM (SELECT DISTINCT ride_name FROM wait_history)
