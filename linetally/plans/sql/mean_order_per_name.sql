-- Mean of the non-NULL order totals per customer name over the id join.
-- Orders are summed per id before the join, so a very frequent id reaches the
-- join as one row; NULL names form one group, a name without totals gets NULL.
WITH per_id AS (
  SELECT id, sum(total) AS total_sum, count(total) AS n_totals
  FROM orders
  GROUP BY id
)
SELECT c.name, try_divide(sum(p.total_sum), sum(p.n_totals)) AS avg_total
FROM customer c, per_id p
WHERE c.id = p.id
GROUP BY c.name
