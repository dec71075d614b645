-- Use of each ingredient by orders the kitchen started from 2026-06-24 to 2026-07-01 (eight days), and days its stock lasts.
WITH u AS (
  SELECT r.ingredient_id, SUM(CAST(l.qty AS BIGINT) * r.qty_required) AS used
  FROM order_lines l JOIN meal_orders o ON o.id = l.order_id JOIN recipes r ON r.product_code = l.product_code
  WHERE o.status IN ('preparing', 'ready', 'delivered', 'noshow') AND o.order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01'
    AND l.qty > 0 AND r.qty_required > 0
  GROUP BY r.ingredient_id
)
SELECT i.id AS ingredient_id, i.name, i.stock, CAST(COALESCE(u.used, 0) AS BIGINT) AS used, COALESCE(u.used, 0) / 8.0 AS daily_use,
       CASE WHEN u.used > 0 THEN GREATEST(COALESCE(i.stock, 0), 0) / (u.used / 8.0) END AS days_left
FROM ingredients i LEFT JOIN u ON u.ingredient_id = i.id
