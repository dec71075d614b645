-- The recipes rows read back from the new snapshot.
SELECT id, product_code, ingredient_id, qty_required FROM recipes
