-- Name and total of every order whose id equals a customer id; NULL ids never pair.
-- An id that holds more than one in 5,000 orders would keep one task busy long after
-- the others. There are fewer than 5,000 such ids; each is split into parts, over which
-- its orders are dealt, and its customers appear in every part.
WITH per_id AS (
  SELECT id, count(*) AS n FROM orders WHERE id IS NOT NULL GROUP BY id
),
hot AS (
  SELECT id, CAST(ceil(5000 * n / (SELECT sum(n) FROM per_id)) AS INT) AS parts
  FROM per_id
  WHERE 5000 * n > (SELECT sum(n) FROM per_id)
),
dealt_orders AS (
  SELECT /*+ BROADCAST(h) */ o.id, o.total, pmod(xxhash64(o.line_id), coalesce(h.parts, 1)) AS part
  FROM orders o LEFT JOIN hot h ON o.id = h.id
),
repeated_customers AS (
  SELECT /*+ BROADCAST(h) */ c.id, c.name, explode(sequence(0, coalesce(h.parts, 1) - 1)) AS part
  FROM customer c LEFT JOIN hot h ON c.id = h.id
)
SELECT c.name, o.total
FROM repeated_customers c, dealt_orders o
WHERE c.id = o.id AND c.part = o.part
