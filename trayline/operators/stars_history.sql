-- Among each student's ten newest orders, the three newest delivered ones that earned stars.
WITH r AS (
  SELECT lower(student_codigo) AS student_key, id, status, created_at,
         ROW_NUMBER() OVER (PARTITION BY lower(student_codigo) ORDER BY created_at DESC, id DESC) AS pos
  FROM meal_orders WHERE student_codigo IS NOT NULL
), d AS (SELECT * FROM r WHERE pos <= 10 AND status = 'delivered'),
e AS (
  SELECT l.order_id, CAST(SUM(CAST(p.stars_reward AS BIGINT) * l.qty) AS BIGINT) AS stars,
         string_agg(COALESCE(l.name, '') || ' (' || COALESCE(CAST(l.qty AS VARCHAR), '') || 'x)', ', ' ORDER BY l.id) AS lines
  FROM order_lines l JOIN products p ON p.product_code = l.product_code AND p.stars_reward > 0
  WHERE l.order_id IN (SELECT id FROM d) GROUP BY l.order_id
), q AS (
  SELECT d.student_key, d.id, e.stars, e.lines, d.created_at,
         ROW_NUMBER() OVER (PARTITION BY d.student_key ORDER BY d.pos) AS rk
  FROM d JOIN e ON e.order_id = d.id WHERE e.stars > 0
)
SELECT student_key, CAST(rk AS INTEGER) AS position, id AS order_id, stars,
       '+' || CAST(stars AS VARCHAR) || ' ⭐ por ' || lines AS description, strftime(created_at, '%Y-%m-%d') AS date_text
FROM q WHERE rk <= 3
