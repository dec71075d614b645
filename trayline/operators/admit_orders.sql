-- One verdict per checkout request against the snapshot; the lowest-seq passing request per student is accepted.
WITH req AS (SELECT DISTINCT ON (seq) * FROM checkout_requests),
acct AS (
  SELECT lower(codigo) AS k, id, wallet_balance, points, ROW_NUMBER() OVER (PARTITION BY lower(codigo) ORDER BY id) AS rn
  FROM students WHERE codigo IS NOT NULL
),
op AS (
  SELECT lower(student_codigo) AS k, order_code, ROW_NUMBER() OVER (PARTITION BY lower(student_codigo) ORDER BY id) AS rn
  FROM meal_orders WHERE status IN ('pending', 'preparing', 'ready') AND student_codigo IS NOT NULL
),
it AS (SELECT request_id, UNNEST(items, recursive := true) FROM req),
facts AS (
  SELECT it.request_id,
         BOOL_OR(p.product_code IS NULL OR p.available IS NULL OR NOT p.available) AS unavailable,
         BOOL_OR(it.qty IS NULL OR it.qty <= 0) AS bad_qty,
         SUM(p.price * it.qty) AS gross,
         MIN(CASE WHEN it.product_code = 'p05' THEN p.price END) AS reward_price
  FROM it LEFT JOIN products p ON p.product_code = it.product_code GROUP BY it.request_id
),
demand AS (
  SELECT it.request_id, r.ingredient_id, SUM(CAST(it.qty AS BIGINT) * r.qty_required) AS required
  FROM it JOIN recipes r ON r.product_code = it.product_code AND r.ingredient_id IS NOT NULL
  WHERE it.qty IS NOT NULL GROUP BY it.request_id, r.ingredient_id
),
short AS (
  SELECT DISTINCT d.request_id FROM demand d LEFT JOIN ingredients i ON i.id = d.ingredient_id
  WHERE COALESCE(i.stock, 0) < d.required
),
first_pass AS (
  SELECT req.request_id, req.seq, a.id AS student_id, op.order_code AS blocking,
    CASE
      WHEN req.student_codigo IS NULL OR req.student_codigo = '' OR req.items IS NULL OR len(req.items) = 0 THEN 'incomplete'
      WHEN a.id IS NULL THEN 'unknown_student'
      WHEN op.order_code IS NOT NULL THEN 'active_order'
      WHEN f.unavailable THEN 'out_of_stock'
      WHEN s.request_id IS NOT NULL THEN 'insufficient_ingredients'
      WHEN COALESCE(a.wallet_balance, 0) < f.gross - CASE WHEN COALESCE(a.points, 0) >= 50 AND f.reward_price IS NOT NULL THEN f.reward_price ELSE 0 END
        THEN 'insufficient_funds'
      WHEN f.bad_qty THEN 'invalid_line'
      ELSE 'passing' END AS v
  FROM req
  LEFT JOIN acct a ON a.k = lower(req.student_codigo) AND a.rn = 1
  LEFT JOIN op ON op.k = lower(req.student_codigo) AND op.rn = 1
  LEFT JOIN facts f ON f.request_id = req.request_id
  LEFT JOIN short s ON s.request_id = req.request_id
),
winners AS (SELECT student_id, MIN(seq) AS first_seq FROM first_pass WHERE v = 'passing' GROUP BY student_id)
SELECT fp.request_id, fp.seq, fp.student_id,
  CASE WHEN fp.v = 'incomplete' THEN 'incomplete'
       WHEN fp.v = 'passing' AND fp.seq = w.first_seq THEN 'accepted'
       WHEN fp.seq > w.first_seq THEN 'active_order'
       ELSE fp.v END AS verdict,
  CASE WHEN fp.v = 'active_order' THEN fp.blocking END AS blocking_code
FROM first_pass fp LEFT JOIN winners w ON w.student_id = fp.student_id
