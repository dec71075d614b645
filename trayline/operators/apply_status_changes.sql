-- Every order with its status set by its highest-seq valid command, if any.
WITH c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (
  SELECT c.order_id, arg_max(c.new_status, c.seq) AS ns FROM c JOIN meal_orders o ON o.id = c.order_id
  WHERE c.new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled') GROUP BY c.order_id
)
SELECT o.id, o.order_code, o.student_codigo, o.student_name, o.total, CASE WHEN v.order_id IS NOT NULL THEN v.ns ELSE o.status END AS status,
       o.order_date, o.created_at
FROM meal_orders o LEFT JOIN v ON v.order_id = o.id
