-- All orders newest first (ties: higher id first), with their lines.
WITH items AS (
  SELECT order_id, LIST({'productCode': product_code, 'name': name, 'emoji': emoji, 'qty': qty, 'unitPrice': unit_price, 'subtotal': subtotal} ORDER BY id) AS items
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY o.created_at DESC, o.id DESC) AS BIGINT) AS position, o.id, o.order_code, o.status, o.created_at, o.total,
       COALESCE(i.items, []) AS items
FROM meal_orders o LEFT JOIN items i ON i.order_id = o.id
