-- Stored rows per table.
SELECT 'students' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM students
UNION ALL SELECT 'products', COUNT(*) FROM products
UNION ALL SELECT 'ingredients', COUNT(*) FROM ingredients
UNION ALL SELECT 'recipes', COUNT(*) FROM recipes
UNION ALL SELECT 'meal_orders', COUNT(*) FROM meal_orders
UNION ALL SELECT 'order_lines', COUNT(*) FROM order_lines
UNION ALL SELECT 'checkout_requests', COUNT(*) FROM checkout_requests
UNION ALL SELECT 'status_changes', COUNT(*) FROM status_changes
UNION ALL SELECT 'admin_commands', COUNT(*) FROM admin_commands
UNION ALL SELECT 'cart_events', COUNT(*) FROM cart_events
UNION ALL SELECT 'auth_attempts', COUNT(*) FROM auth_attempts
