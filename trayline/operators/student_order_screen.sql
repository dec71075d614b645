-- Each student's ten newest orders with page numbers, line count and step states.
WITH r AS (
  SELECT lower(student_codigo) AS student_key, id, status,
         ROW_NUMBER() OVER (PARTITION BY lower(student_codigo) ORDER BY created_at DESC, id DESC) AS pos
  FROM meal_orders WHERE student_codigo IS NOT NULL
), k AS (SELECT *, COUNT(*) OVER (PARTITION BY student_key) AS m FROM r WHERE pos <= 10),
c AS (SELECT order_id, COUNT(*) AS n FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT k.student_key, k.id AS order_id, CAST(k.pos AS INTEGER) AS position, CAST((k.pos - 1) // 6 AS INTEGER) AS page,
       CAST(CEIL(k.m / 6.0) AS INTEGER) AS page_count, CAST(COALESCE(c.n, 0) AS INTEGER) AS items,
       [CASE WHEN k.status = 'delivered' THEN 'done'
             WHEN k.status IN ('cancelled', 'noshow') THEN CASE WHEN s = 4 THEN 'cancelled' ELSE 'done' END
             WHEN k.status NOT IN ('pending', 'preparing', 'ready') OR k.status IS NULL THEN 'todo'
             WHEN (CASE k.status WHEN 'pending' THEN 1 WHEN 'preparing' THEN 2 ELSE 3 END) > s THEN 'done'
             WHEN (CASE k.status WHEN 'pending' THEN 1 WHEN 'preparing' THEN 2 ELSE 3 END) = s THEN 'active'
             ELSE 'todo' END FOR s IN [1, 2, 3, 4]] AS step_states
FROM k LEFT JOIN c ON c.order_id = k.id
