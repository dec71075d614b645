-- The newest 150 orders (no filters), each with its lines in line id order.
WITH top AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY created_at DESC, id DESC) AS pos FROM meal_orders
), items AS (
  SELECT order_id, LIST({'productCode': product_code, 'name': name, 'emoji': emoji, 'qty': qty, 'unitPrice': unit_price, 'subtotal': subtotal} ORDER BY id) AS items
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(t.pos AS INTEGER) AS position, t.id, t.order_code, t.student_codigo, t.status, t.order_date, t.created_at, t.total,
       COALESCE(i.items, []) AS items
FROM top t LEFT JOIN items i ON i.order_id = t.id WHERE t.pos <= 150
