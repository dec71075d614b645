-- Menu records in camelCase with defaults.
SELECT id, product_code AS productCode, name, category, price, emoji, available, counts_sandwich AS countsSandwich,
       COALESCE(stars_reward, 0) AS starsReward, NULLIF(description, '') AS description, NULLIF(image_url, '') AS imageUrl
FROM products
