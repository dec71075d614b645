-- Every (table, row id, rule) broken: not-null, check, length, money range, uniqueness and foreign keys.
SELECT 'students' AS table_name, id AS row_id, 'codigo:not_null' AS rule FROM students WHERE codigo IS NULL
UNION ALL SELECT 'students' AS table_name, id AS row_id, 'name:not_null' AS rule FROM students WHERE name IS NULL
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'product_code:not_null' AS rule FROM products WHERE product_code IS NULL
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'name:not_null' AS rule FROM products WHERE name IS NULL
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'category:not_null' AS rule FROM products WHERE category IS NULL
UNION ALL SELECT 'products' AS table_name, id AS row_id, 'price:not_null' AS rule FROM products WHERE price IS NULL
UNION ALL SELECT 'meal_orders' AS table_name, id AS row_id, 'order_code:not_null' AS rule FROM meal_orders WHERE order_code IS NULL
UNION ALL SELECT 'order_lines' AS table_name, id AS row_id, 'qty:not_null' AS rule FROM order_lines WHERE qty IS NULL
UNION ALL SELECT 'ingredients' AS table_name, id AS row_id, 'name:not_null' AS rule FROM ingredients WHERE name IS NULL
UNION ALL SELECT 'students', id, 'strikes:check' FROM students WHERE NOT (strikes >= 0)
UNION ALL SELECT 'students', id, 'stamps:check' FROM students WHERE NOT (stamps BETWEEN 0 AND 10)
UNION ALL SELECT 'students', id, 'stamps_today:check' FROM students WHERE NOT (stamps_today BETWEEN 0 AND 2)
UNION ALL SELECT 'products', id, 'price:check' FROM products WHERE NOT (price >= 0)
UNION ALL SELECT 'meal_orders', id, 'status:check' FROM meal_orders WHERE NOT (status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled'))
UNION ALL SELECT 'order_lines', id, 'qty:check' FROM order_lines WHERE NOT (qty > 0)
UNION ALL SELECT 'ingredients', id, 'stock:check' FROM ingredients WHERE NOT (stock >= 0)
UNION ALL SELECT 'ingredients', id, 'low_stock_threshold:check' FROM ingredients WHERE NOT (low_stock_threshold >= 0)
UNION ALL SELECT 'recipes', id, 'qty_required:check' FROM recipes WHERE NOT (qty_required > 0)
UNION ALL SELECT 'students', id, 'codigo:length' FROM students WHERE length(codigo) > 100
UNION ALL SELECT 'students', id, 'name:length' FROM students WHERE length(name) > 100
UNION ALL SELECT 'products', id, 'product_code:length' FROM products WHERE length(product_code) > 10
UNION ALL SELECT 'products', id, 'name:length' FROM products WHERE length(name) > 100
UNION ALL SELECT 'products', id, 'emoji:length' FROM products WHERE length(emoji) > 10
UNION ALL SELECT 'products', id, 'category:length' FROM products WHERE length(category) > 50
UNION ALL SELECT 'meal_orders', id, 'order_code:length' FROM meal_orders WHERE length(order_code) > 10
UNION ALL SELECT 'meal_orders', id, 'student_codigo:length' FROM meal_orders WHERE length(student_codigo) > 100
UNION ALL SELECT 'meal_orders', id, 'student_name:length' FROM meal_orders WHERE length(student_name) > 100
UNION ALL SELECT 'order_lines', id, 'product_code:length' FROM order_lines WHERE length(product_code) > 10
UNION ALL SELECT 'order_lines', id, 'name:length' FROM order_lines WHERE length(name) > 100
UNION ALL SELECT 'order_lines', id, 'emoji:length' FROM order_lines WHERE length(emoji) > 10
UNION ALL SELECT 'ingredients', id, 'name:length' FROM ingredients WHERE length(name) > 100
UNION ALL SELECT 'ingredients', id, 'unit:length' FROM ingredients WHERE length(unit) > 20
UNION ALL SELECT 'recipes', id, 'product_code:length' FROM recipes WHERE length(product_code) > 10
UNION ALL SELECT 'students', id, 'wallet_balance:range' FROM students WHERE abs(wallet_balance) > 999999.99
UNION ALL SELECT 'students', id, 'points:range' FROM students WHERE abs(points) > 999999.99
UNION ALL SELECT 'students', id, 'total_spent:range' FROM students WHERE abs(total_spent) > 999999.99
UNION ALL SELECT 'products', id, 'price:range' FROM products WHERE abs(price) > 999999.99
UNION ALL SELECT 'meal_orders', id, 'total:range' FROM meal_orders WHERE abs(total) > 999999.99
UNION ALL SELECT 'order_lines', id, 'unit_price:range' FROM order_lines WHERE abs(unit_price) > 999999.99
UNION ALL SELECT 'order_lines', id, 'subtotal:range' FROM order_lines WHERE abs(subtotal) > 999999.99
UNION ALL SELECT 'students', x.id, 'codigo:unique' FROM students x JOIN (SELECT codigo FROM students WHERE codigo IS NOT NULL GROUP BY codigo HAVING COUNT(*) > 1) d ON d.codigo = x.codigo
UNION ALL SELECT 'products', x.id, 'product_code:unique' FROM products x JOIN (SELECT product_code FROM products WHERE product_code IS NOT NULL GROUP BY product_code HAVING COUNT(*) > 1) d ON d.product_code = x.product_code
UNION ALL SELECT 'meal_orders', x.id, 'order_code:unique' FROM meal_orders x JOIN (SELECT order_code FROM meal_orders WHERE order_code IS NOT NULL GROUP BY order_code HAVING COUNT(*) > 1) d ON d.order_code = x.order_code
UNION ALL SELECT 'ingredients', x.id, 'name:unique' FROM ingredients x JOIN (SELECT name FROM ingredients WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1) d ON d.name = x.name
UNION ALL SELECT 'recipes', x.id, 'product_code+ingredient_id:unique' FROM recipes x JOIN (SELECT product_code, ingredient_id FROM recipes WHERE product_code IS NOT NULL AND ingredient_id IS NOT NULL GROUP BY product_code, ingredient_id HAVING COUNT(*) > 1) d ON d.product_code = x.product_code AND d.ingredient_id = x.ingredient_id
UNION ALL SELECT 'meal_orders', id, 'student_codigo:foreign_key' FROM meal_orders WHERE student_codigo IS NOT NULL AND student_codigo NOT IN (SELECT codigo FROM students WHERE codigo IS NOT NULL)
UNION ALL SELECT 'order_lines', id, 'order_id:foreign_key' FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM meal_orders WHERE id IS NOT NULL)
UNION ALL SELECT 'order_lines', id, 'product_code:foreign_key' FROM order_lines WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL)
UNION ALL SELECT 'recipes', id, 'product_code:foreign_key' FROM recipes WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM products WHERE product_code IS NOT NULL)
UNION ALL SELECT 'recipes', id, 'ingredient_id:foreign_key' FROM recipes WHERE ingredient_id IS NOT NULL AND ingredient_id NOT IN (SELECT id FROM ingredients WHERE id IS NOT NULL)
