-- Priced request lines with the free coffee (p05) for students with at least 50 points.
WITH req AS (SELECT DISTINCT ON (seq) * FROM checkout_requests),
acct AS (SELECT lower(codigo) AS k, points, ROW_NUMBER() OVER (PARTITION BY lower(codigo) ORDER BY id) AS rn FROM students WHERE codigo IS NOT NULL),
it AS (SELECT request_id, student_codigo, UNNEST(items, recursive := true) FROM req),
j AS (
  SELECT it.*, p.price, a.points,
         BOOL_AND(p.product_code IS NOT NULL) OVER (PARTITION BY it.request_id) AS all_known,
         MIN(CASE WHEN it.product_code = 'p05' THEN it.line_no END) OVER (PARTITION BY it.request_id) AS reward_line
  FROM it LEFT JOIN products p ON p.product_code = it.product_code
  LEFT JOIN acct a ON a.k = lower(it.student_codigo) AND a.rn = 1
  WHERE a.k IS NOT NULL
), priced AS (
  SELECT request_id, line_no, product_code, qty, price AS unit_price,
         CAST(price * qty - CASE WHEN COALESCE(points, 0) >= 50 AND line_no = reward_line THEN price ELSE 0 END AS DECIMAL(18,2)) AS subtotal,
         CAST(CASE WHEN COALESCE(points, 0) >= 50 AND reward_line IS NOT NULL THEN 50 ELSE 0 END AS DECIMAL(18,2)) AS points_redeemed
  FROM j WHERE all_known
)
SELECT request_id, line_no, product_code, qty, unit_price, subtotal,
       CAST(SUM(subtotal) OVER (PARTITION BY request_id) AS DECIMAL(18,2)) AS total, points_redeemed
FROM priced
