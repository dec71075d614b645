-- Request lines whose product is unknown or not available, with display name and emoji.
WITH req AS (SELECT DISTINCT ON (seq) * FROM checkout_requests),
it AS (SELECT request_id, UNNEST(items, recursive := true) FROM req)
SELECT it.request_id, it.line_no, it.product_code,
       CASE WHEN p.product_code IS NOT NULL AND p.name IS NOT NULL AND p.name <> '' THEN p.name ELSE it.name END AS name,
       CASE WHEN p.product_code IS NOT NULL AND p.emoji IS NOT NULL AND p.emoji <> '' THEN p.emoji ELSE '' END AS emoji
FROM it LEFT JOIN products p ON p.product_code = it.product_code
WHERE p.product_code IS NULL OR p.available IS NULL OR NOT p.available
