-- Per order with a valid command: stored status and the status of its highest-seq valid command.
WITH c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (
  SELECT c.* FROM c JOIN meal_orders o ON o.id = c.order_id
  WHERE c.new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled')
)
SELECT v.order_id, o.status AS old_status, arg_max(v.new_status, v.seq) AS new_status
FROM v JOIN meal_orders o ON o.id = v.order_id GROUP BY v.order_id, o.status
