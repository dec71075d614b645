-- Orders whose total is missing or differs from the sum of their lines, with the sum over distinct lines.
WITH once AS (SELECT DISTINCT order_id, product_code, name, emoji, qty, unit_price, subtotal FROM order_lines),
s AS (
  SELECT o.id AS order_id, o.total,
         CAST(COALESCE((SELECT SUM(l.subtotal) FROM order_lines l WHERE l.order_id = o.id), 0) AS DECIMAL(18,2)) AS lines_total,
         CAST(COALESCE((SELECT SUM(l.subtotal) FROM once l WHERE l.order_id = o.id), 0) AS DECIMAL(18,2)) AS once_total
  FROM meal_orders o
)
SELECT *, CASE WHEN total IS NULL THEN 'missing_total' WHEN total = once_total THEN 'repeated_lines' ELSE 'other' END AS cause
FROM s WHERE total IS DISTINCT FROM lines_total OR total IS NULL
