-- Products with accepted toggles: flipped once per command (null stays null).
WITH c AS (SELECT DISTINCT ON (seq) * FROM admin_commands WHERE route = 'toggle'),
n AS (SELECT c.product_code, COUNT(*) AS toggles FROM c JOIN products p ON p.product_code = c.product_code GROUP BY c.product_code)
SELECT n.product_code, CAST(n.toggles AS BIGINT) AS toggles, CASE WHEN n.toggles % 2 = 1 THEN NOT p.available ELSE p.available END AS available
FROM n JOIN products p ON p.product_code = n.product_code
