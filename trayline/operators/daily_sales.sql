-- Delivered orders, units and revenue per order date and current product category.
SELECT o.order_date, p.category, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders,
       CAST(SUM(l.qty) AS BIGINT) AS units, CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS revenue
FROM order_lines l JOIN meal_orders o ON o.id = l.order_id AND o.status = 'delivered'
LEFT JOIN products p ON p.product_code = l.product_code
GROUP BY o.order_date, p.category
