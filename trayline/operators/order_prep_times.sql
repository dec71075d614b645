-- Start of preparation, ready and delivery time per order, from the times of its status commands.
WITH c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (
  SELECT c.*, COALESCE(LAG(c.new_status) OVER (PARTITION BY c.order_id ORDER BY c.seq), o.status) AS prev_status
  FROM c JOIN meal_orders o ON o.id = c.order_id
  WHERE c.new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled')
), m AS (SELECT * FROM v WHERE prev_status IS DISTINCT FROM new_status),
p AS (SELECT order_id, MIN(ts) AS preparing_at FROM m WHERE new_status = 'preparing' GROUP BY order_id),
t AS (
  SELECT p.order_id, p.preparing_at, MIN(m.ts) FILTER (m.new_status = 'ready') AS ready_at,
         MIN(m.ts) FILTER (m.new_status = 'delivered') AS delivered_at
  FROM p JOIN m ON m.order_id = p.order_id AND m.ts >= p.preparing_at GROUP BY p.order_id, p.preparing_at
)
SELECT *, DATE_SUB('minute', preparing_at, ready_at) AS ready_minutes, DATE_SUB('minute', preparing_at, delivered_at) AS delivered_minutes
FROM t
