-- Stock after every movement of consuming or restoring moves, applied one step at a time per ingredient
-- (consumption floored at zero with a null stock as 0; restoration in full, a null stock staying null).
WITH RECURSIVE c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (
  SELECT c.seq, c.order_id, c.new_status, o.status AS stored
  FROM c JOIN meal_orders o ON o.id = c.order_id
  WHERE c.new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled')
), m AS (
  SELECT seq, order_id, COALESCE(LAG(new_status) OVER (PARTITION BY order_id ORDER BY seq), stored) AS prev, new_status FROM v
), k AS (
  SELECT seq, order_id, CASE WHEN prev = 'pending' AND new_status = 'preparing' THEN 'consume' ELSE 'restore' END AS kind
  FROM m WHERE (prev = 'pending' AND new_status = 'preparing') OR (new_status = 'cancelled' AND prev IN ('preparing', 'ready'))
), mv AS (
  SELECT k.seq, l.id AS line_id, r.ingredient_id, r.id AS recipe_id, k.kind,
         CAST(CASE WHEN k.kind = 'consume' THEN -1 ELSE 1 END * l.qty * r.qty_required AS BIGINT) AS delta,
         ROW_NUMBER() OVER (PARTITION BY r.ingredient_id ORDER BY k.seq, l.id, r.id) AS rn
  FROM k JOIN order_lines l ON l.order_id = k.order_id
  JOIN recipes r ON r.product_code = l.product_code AND r.ingredient_id IN (SELECT id FROM ingredients)
), run(ingredient_id, rn, x) AS (
  SELECT mv.ingredient_id, mv.rn,
         CASE WHEN mv.kind = 'consume' THEN GREATEST(0, COALESCE(i.stock, 0) + COALESCE(mv.delta, 0))
              ELSE i.stock + COALESCE(mv.delta, 0) END
  FROM mv JOIN ingredients i ON i.id = mv.ingredient_id WHERE mv.rn = 1
  UNION ALL
  SELECT mv.ingredient_id, mv.rn,
         CASE WHEN mv.kind = 'consume' THEN GREATEST(0, COALESCE(run.x, 0) + COALESCE(mv.delta, 0))
              ELSE run.x + COALESCE(mv.delta, 0) END
  FROM run JOIN mv ON mv.ingredient_id = run.ingredient_id AND mv.rn = run.rn + 1
)
SELECT mv.seq, mv.line_id, mv.ingredient_id, mv.recipe_id, mv.kind, mv.delta, CAST(run.x AS BIGINT) AS stock_after
FROM mv JOIN run ON run.ingredient_id = mv.ingredient_id AND run.rn = mv.rn
