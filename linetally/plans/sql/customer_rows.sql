-- Every row of the typed customer scan, all columns; the listing order
-- (name, then id, then start date, NULL first) is applied when numbering.
SELECT id, start_date, name FROM customer
