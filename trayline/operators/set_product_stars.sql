-- Star rewards from the highest-seq valid command per product.
WITH c AS (SELECT DISTINCT ON (seq) * FROM admin_commands WHERE route = 'stars'),
ok AS (SELECT c.* FROM c JOIN products p ON p.product_code = c.product_code WHERE c.stars IS NULL OR c.stars >= 0)
SELECT product_code, arg_max(stars, seq) AS stars_reward, CAST(COUNT(*) AS BIGINT) AS commands FROM ok GROUP BY product_code
