-- Valid status commands as moves from the previous valid command's status (or the stored one).
WITH c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (
  SELECT c.seq, c.order_id, c.new_status, o.status AS stored
  FROM c JOIN meal_orders o ON o.id = c.order_id
  WHERE c.new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled')
), m AS (
  SELECT seq, order_id, COALESCE(LAG(new_status) OVER (PARTITION BY order_id ORDER BY seq), stored) AS prev_status, new_status FROM v
)
SELECT seq, order_id, prev_status, new_status,
       COALESCE(prev_status = 'pending' AND new_status = 'preparing', FALSE) AS consume,
       COALESCE(new_status = 'cancelled' AND prev_status IN ('preparing', 'ready'), FALSE) AS restore,
       new_status = 'cancelled' AS refund,
       COALESCE((prev_status, new_status) IN (('pending', 'preparing'), ('pending', 'cancelled'), ('preparing', 'ready'),
                                             ('preparing', 'cancelled'), ('ready', 'delivered'), ('ready', 'noshow')), FALSE) AS offered
FROM m
