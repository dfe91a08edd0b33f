-- Distinct parks of the fact table ranked by name, then id.
SELECT park_id, park_name, CAST(row_number() OVER (ORDER BY park_name, park_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT park_id, park_name FROM wait_history)
