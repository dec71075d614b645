-- The three lowest-id products not switched off.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id) AS INTEGER) AS position, id, product_code, name, price
FROM products WHERE available IS NULL OR available ORDER BY id LIMIT 3
