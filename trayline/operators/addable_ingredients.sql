-- Every (product, ingredient) pair not already in that product's recipe.
SELECT p.product_code, i.id AS ingredient_id, i.name AS ingredient_name
FROM (SELECT DISTINCT product_code FROM products) p CROSS JOIN ingredients i
WHERE NOT EXISTS (SELECT 1 FROM recipes r WHERE r.product_code = p.product_code AND r.ingredient_id = i.id)
