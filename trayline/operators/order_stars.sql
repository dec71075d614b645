-- Stars per order at current rewards.
SELECT o.id AS order_id,
       CAST(COALESCE((SELECT SUM(COALESCE(CAST(l.qty AS BIGINT) * p.stars_reward, 0)) FROM order_lines l LEFT JOIN products p ON p.product_code = l.product_code WHERE l.order_id = o.id), 0) AS BIGINT) AS stars
FROM meal_orders o
