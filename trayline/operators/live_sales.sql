-- Sales per day and line identity, with every order at the status of its last valid command.
WITH last AS (
  SELECT order_id, max_by(new_status, seq) AS new_status FROM status_changes
  WHERE new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled') GROUP BY order_id
), counted AS (
  SELECT o.id, o.order_date FROM meal_orders o LEFT JOIN last ON last.order_id = o.id
  WHERE coalesce(last.new_status, o.status) = 'delivered'
)
SELECT c.order_date, l.product_code, l.name, l.emoji, COUNT(DISTINCT c.id) AS orders, CAST(SUM(l.qty) AS BIGINT) AS units,
       CAST(SUM(coalesce(l.subtotal, 0)) AS DECIMAL(18,2)) AS revenue
FROM counted c JOIN order_lines l ON l.order_id = c.id
GROUP BY ALL
