-- Recomputed availability: false when some known recipe ingredient has stock below the quantity.
WITH short AS (
  SELECT r.product_code, BOOL_OR(COALESCE(i.stock < r.qty_required, FALSE)) AS s
  FROM recipes r JOIN ingredients i ON i.id = r.ingredient_id GROUP BY r.product_code
)
SELECT p.product_code, p.available AS old, NOT COALESCE(short.s, FALSE) AS available,
       (p.available IS NULL OR p.available <> NOT COALESCE(short.s, FALSE)) AS changed
FROM products p LEFT JOIN short ON short.product_code = p.product_code
