-- Ingredient demand of pending orders against current stock.
WITH d AS (
  SELECT r.ingredient_id, CAST(SUM(CAST(l.qty AS BIGINT) * r.qty_required) AS BIGINT) AS required
  FROM order_lines l JOIN meal_orders o ON o.id = l.order_id AND o.status = 'pending'
  JOIN recipes r ON r.product_code = l.product_code AND r.ingredient_id IS NOT NULL AND r.qty_required > 0
  WHERE l.qty > 0 AND l.product_code IS NOT NULL
  GROUP BY r.ingredient_id
)
SELECT d.ingredient_id, i.name, d.required, i.stock, COALESCE(i.stock, 0) < d.required AS short
FROM d LEFT JOIN ingredients i ON i.id = d.ingredient_id
