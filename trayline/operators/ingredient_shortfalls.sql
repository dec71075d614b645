-- (request, ingredient) pairs where stock (unknown or null as 0) is below the demand.
WITH req AS (SELECT DISTINCT ON (seq) * FROM checkout_requests),
it AS (SELECT request_id, UNNEST(items, recursive := true) FROM req),
d AS (
  SELECT it.request_id, r.ingredient_id, CAST(SUM(CAST(it.qty AS BIGINT) * r.qty_required) AS BIGINT) AS required
  FROM it JOIN recipes r ON r.product_code = it.product_code AND r.ingredient_id IS NOT NULL
  WHERE it.qty IS NOT NULL GROUP BY it.request_id, r.ingredient_id
)
SELECT d.request_id, d.ingredient_id, i.name, d.required, COALESCE(i.stock, 0) AS available
FROM d LEFT JOIN ingredients i ON i.id = d.ingredient_id
WHERE COALESCE(i.stock, 0) < d.required
