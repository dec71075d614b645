-- Every order with its lines in line id order.
WITH items AS (
  SELECT order_id, LIST({'productCode': product_code, 'name': name, 'emoji': emoji, 'qty': qty, 'unitPrice': unit_price, 'subtotal': subtotal} ORDER BY id) AS items
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.id, o.order_code, o.student_codigo, o.student_name, o.total, o.status, o.order_date, o.created_at,
       COALESCE(i.items, []) AS items
FROM meal_orders o LEFT JOIN items i ON i.order_id = o.id
