-- Cart lines rebuilt from each student's ten newest orders at current names and prices.
WITH r AS (
  SELECT id, ROW_NUMBER() OVER (PARTITION BY lower(student_codigo) ORDER BY created_at DESC, id DESC) AS pos
  FROM meal_orders WHERE student_codigo IS NOT NULL
)
SELECT l.order_id, l.id AS line_id, l.product_code, p.name, p.emoji, l.qty, p.price AS unit_price, CAST(p.price * l.qty AS DECIMAL(18,2)) AS price
FROM order_lines l JOIN r ON r.id = l.order_id AND r.pos <= 10 JOIN products p ON p.product_code = l.product_code AND p.available
