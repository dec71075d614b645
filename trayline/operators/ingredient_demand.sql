-- Units of each ingredient each request needs: sum of qty x qty_required over its items and recipe rows.
WITH req AS (SELECT DISTINCT ON (seq) * FROM checkout_requests),
it AS (SELECT request_id, UNNEST(items, recursive := true) FROM req)
SELECT it.request_id, r.ingredient_id, CAST(SUM(CAST(it.qty AS BIGINT) * r.qty_required) AS BIGINT) AS required
FROM it JOIN recipes r ON r.product_code = it.product_code AND r.ingredient_id IS NOT NULL
WHERE it.qty IS NOT NULL
GROUP BY it.request_id, r.ingredient_id
