-- Descriptions and images from the highest-seq describe command per known product.
WITH c AS (SELECT DISTINCT ON (seq) * FROM admin_commands WHERE route = 'describe'),
u AS (SELECT product_code, arg_max({'d': description, 'i': image_url}, seq) AS v FROM c GROUP BY product_code)
SELECT p.product_code, CASE WHEN u.product_code IS NOT NULL THEN u.v.d ELSE p.description END AS description,
       CASE WHEN u.product_code IS NOT NULL THEN u.v.i ELSE p.image_url END AS image_url, u.product_code IS NOT NULL AS updated
FROM products p LEFT JOIN u ON u.product_code = p.product_code
