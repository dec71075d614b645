-- Four progress steps per order with their state and the last step's label.
WITH s(step, step_name) AS (VALUES (1, 'pending'), (2, 'preparing'), (3, 'ready'), (4, 'delivered')),
o AS (
  SELECT id, status, CASE status WHEN 'pending' THEN 1 WHEN 'preparing' THEN 2 WHEN 'ready' THEN 3 END AS idx FROM meal_orders
)
SELECT o.id, CAST(s.step AS INTEGER) AS step, s.step_name,
       CASE WHEN o.status = 'delivered' THEN 'done'
            WHEN o.status IN ('cancelled', 'noshow') THEN CASE WHEN s.step = 4 THEN 'cancelled' ELSE 'done' END
            WHEN o.idx IS NULL THEN 'todo'
            WHEN o.idx > s.step THEN 'done' WHEN o.idx = s.step THEN 'active' ELSE 'todo' END AS state,
       CASE WHEN s.step = 4 THEN CASE WHEN o.status = 'noshow' THEN 'No Recogido' WHEN o.status = 'cancelled' THEN 'Cancelado' ELSE 'Entregado' END END AS label
FROM o CROSS JOIN s
