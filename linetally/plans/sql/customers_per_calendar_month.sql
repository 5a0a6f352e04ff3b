-- Customers of the typed scan per calendar month of a day/month/year start date.
-- Only real dates of one or two digits for day and month and four for the year
-- count; everything else, NULL included, forms one NULL group.
SELECT
  CAST(CASE WHEN start_date RLIKE '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$'
            THEN month(try_to_date(start_date, 'd/M/yyyy')) END AS INT) AS month,
  count(*) AS n
FROM customer
GROUP BY 1
