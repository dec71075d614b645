-- Recipe rows whose ingredient exists, with its name and unit.
SELECT r.id AS recipe_id, r.product_code, r.ingredient_id, i.name AS ingredient_name, i.unit AS ingredient_unit, r.qty_required
FROM recipes r JOIN ingredients i ON i.id = r.ingredient_id
