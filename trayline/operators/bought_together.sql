-- Ordered pairs of products that share a delivered order, with confidence and lift.
WITH held AS (
  SELECT DISTINCT l.order_id, l.product_code FROM order_lines l JOIN meal_orders o ON o.id = l.order_id AND o.status = 'delivered'
  WHERE l.qty > 0 AND l.product_code IS NOT NULL
), one AS (SELECT product_code, COUNT(*) AS n FROM held GROUP BY product_code),
pairs AS (
  SELECT a.product_code, b.product_code AS other_code, COUNT(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_code <> b.product_code GROUP BY ALL
)
SELECT p.product_code, p.other_code, p.together, p.together / x.n AS confidence,
       CAST(p.together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs p JOIN one x ON x.product_code = p.product_code JOIN one y ON y.product_code = p.other_code
