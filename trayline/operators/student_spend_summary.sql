-- Orders, delivered spend, refunds and points per lower-cased student code, 2026-06-24 to 2026-07-01.
WITH o AS (
  SELECT *, LOWER(student_codigo) AS student_key FROM meal_orders
  WHERE order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01' AND student_codigo IS NOT NULL
), stars AS (
  SELECT l.order_id, SUM(COALESCE(CAST(l.qty AS BIGINT) * p.stars_reward, 0)) AS n
  FROM order_lines l LEFT JOIN products p ON p.product_code = l.product_code GROUP BY l.order_id
)
SELECT o.student_key, (SELECT MIN(s.id) FROM students s WHERE LOWER(s.codigo) = o.student_key) AS student_id, COUNT(*) AS orders,
       CAST(SUM(CASE WHEN o.status = 'delivered' THEN COALESCE(o.total, 0) ELSE 0 END) AS DECIMAL(18,2)) AS delivered_spend,
       CAST(SUM(CASE WHEN o.status = 'cancelled' THEN COALESCE(o.total, 0) ELSE 0 END) AS DECIMAL(18,2)) AS refunds,
       CAST(SUM(CASE WHEN o.status = 'delivered' THEN COALESCE(stars.n, 0) ELSE 0 END) AS BIGINT) AS points_earned
FROM o LEFT JOIN stars ON stars.order_id = o.id
GROUP BY o.student_key
