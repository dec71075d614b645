-- Refund of every move to cancelled, per student in seq order, one move at a time: wallet back by the
-- order total (a null wallet stays null), spend and points reduced and floored at zero.
WITH RECURSIVE c AS (SELECT DISTINCT ON (seq) * FROM status_changes),
v AS (
  SELECT c.seq, c.order_id, c.new_status FROM c JOIN meal_orders o ON o.id = c.order_id
  WHERE c.new_status IN ('pending', 'preparing', 'ready', 'delivered', 'noshow', 'cancelled')
), st AS (
  SELECT l.order_id, SUM(COALESCE(CAST(l.qty AS BIGINT) * p.stars_reward, 0)) AS stars
  FROM order_lines l LEFT JOIN products p ON p.product_code = l.product_code WHERE l.order_id IS NOT NULL GROUP BY l.order_id
), mv AS (
  SELECT v.seq, s.id AS student_id, COALESCE(o.total, 0) AS t, COALESCE(st.stars, 0) AS s,
         s.wallet_balance AS w0, s.total_spent AS s0, s.points AS p0,
         ROW_NUMBER() OVER (PARTITION BY s.id ORDER BY v.seq) AS rn
  FROM v JOIN meal_orders o ON o.id = v.order_id JOIN students s ON s.codigo = o.student_codigo
  LEFT JOIN st ON st.order_id = v.order_id
  WHERE v.new_status = 'cancelled'
), run(student_id, rn, w, sp, pt) AS (
  SELECT student_id, rn, CAST(w0 + t AS DECIMAL(18,2)), CAST(GREATEST(0, COALESCE(s0, 0) - t) AS DECIMAL(18,2)),
         CAST(GREATEST(0, COALESCE(p0, 0) - s) AS DECIMAL(18,2))
  FROM mv WHERE rn = 1
  UNION ALL
  SELECT mv.student_id, mv.rn, CAST(run.w + mv.t AS DECIMAL(18,2)), CAST(GREATEST(0, run.sp - mv.t) AS DECIMAL(18,2)),
         CAST(GREATEST(0, run.pt - mv.s) AS DECIMAL(18,2))
  FROM run JOIN mv ON mv.student_id = run.student_id AND mv.rn = run.rn + 1
), last AS (SELECT student_id, MAX(rn) AS n FROM run GROUP BY student_id)
SELECT run.student_id, CAST(last.n AS BIGINT) AS refunds, run.w AS wallet_balance, run.sp AS total_spent, run.pt AS points
FROM run JOIN last ON last.student_id = run.student_id AND last.n = run.rn
