-- The whole menu in id order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position, id, product_code, name, category, price, available FROM products
