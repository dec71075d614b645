-- Every product with its recipe sorted by ingredient name (nulls last), then recipe id.
WITH items AS (
  SELECT r.product_code,
         LIST({'recipeId': r.id, 'ingredientId': r.ingredient_id, 'ingredientName': i.name, 'ingredientUnit': i.unit, 'qtyRequired': r.qty_required}
              ORDER BY i.name ASC NULLS LAST, r.id) AS recipe_items
  FROM recipes r LEFT JOIN ingredients i ON i.id = r.ingredient_id GROUP BY r.product_code
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY p.name, p.product_code) AS INTEGER) AS position, p.product_code, p.name AS product_name,
       p.emoji AS product_emoji, COALESCE(items.recipe_items, []) AS recipe_items, CAST(len(COALESCE(items.recipe_items, [])) AS INTEGER) AS item_count
FROM products p LEFT JOIN items ON items.product_code = p.product_code
