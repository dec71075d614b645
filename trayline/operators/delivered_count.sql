-- Delivered orders between 2026-06-24 and 2026-07-01 inclusive, with the range used.
SELECT DATE '2026-06-24' AS from_date, DATE '2026-07-01' AS to_date, CAST(COUNT(*) AS BIGINT) AS delivered_orders
FROM meal_orders WHERE status = 'delivered' AND order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01'
