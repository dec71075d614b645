-- Products whose availability is true.
SELECT CAST(COUNT(*) FILTER (WHERE available) AS BIGINT) AS available_products FROM products
