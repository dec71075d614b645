-- Final cart lines: taps after the line's last remove, +1 per add of an available product, -1 per decrement floored at 0.
WITH e AS (SELECT DISTINCT ON (seq) * FROM cart_events),
owner AS (SELECT cart_id, arg_max(student_id, seq) AS student_id FROM e GROUP BY cart_id),
t AS (
  SELECT e.* FROM e LEFT JOIN products p ON p.product_code = e.product_code
  WHERE e.action IN ('decrement', 'remove') OR (e.action = 'add' AND p.available)
), cut AS (SELECT cart_id, product_code, MAX(seq) AS s FROM t WHERE action = 'remove' GROUP BY cart_id, product_code),
live AS (
  SELECT t.cart_id, t.product_code, t.seq, CASE WHEN t.action = 'add' THEN 1 ELSE -1 END AS d
  FROM t LEFT JOIN cut ON cut.cart_id = t.cart_id AND cut.product_code = t.product_code
  WHERE t.action <> 'remove' AND (cut.s IS NULL OR t.seq > cut.s)
), run AS (
  SELECT *, SUM(d) OVER (PARTITION BY cart_id, product_code ORDER BY seq) AS s FROM live
), fin AS (
  SELECT cart_id, product_code, arg_max(s, seq) - LEAST(0, MIN(s)) AS qty FROM run GROUP BY cart_id, product_code
)
SELECT fin.cart_id, fin.product_code, owner.student_id, CAST(fin.qty AS INTEGER) AS qty
FROM fin JOIN owner ON owner.cart_id = fin.cart_id WHERE fin.qty > 0
