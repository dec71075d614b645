-- Requests (copies removed) whose lower-cased code has an open order; the lowest-id open order blocks.
WITH req AS (SELECT DISTINCT ON (seq) * FROM checkout_requests),
op AS (
  SELECT lower(student_codigo) AS k, id, order_code, ROW_NUMBER() OVER (PARTITION BY lower(student_codigo) ORDER BY id) AS rn
  FROM meal_orders WHERE status IN ('pending', 'preparing', 'ready') AND student_codigo IS NOT NULL
)
SELECT req.request_id, op.id AS blocking_order_id, op.order_code AS blocking_code
FROM req JOIN op ON lower(req.student_codigo) = op.k AND op.rn = 1
