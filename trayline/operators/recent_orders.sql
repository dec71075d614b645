-- Each student's ten newest orders (code compared lower-cased) with their lines.
WITH r AS (
  SELECT *, LOWER(student_codigo) AS student_key,
         ROW_NUMBER() OVER (PARTITION BY LOWER(student_codigo) ORDER BY created_at DESC, id DESC) AS pos
  FROM meal_orders WHERE student_codigo IS NOT NULL
), items AS (
  SELECT order_id, LIST({'productCode': product_code, 'name': name, 'emoji': emoji, 'qty': qty, 'unitPrice': unit_price, 'subtotal': subtotal} ORDER BY id) AS items
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT r.student_key, CAST(r.pos AS INTEGER) AS position, r.id, r.order_code, r.status, r.created_at, r.total, COALESCE(i.items, []) AS items
FROM r LEFT JOIN items i ON i.order_id = r.id WHERE r.pos <= 10
