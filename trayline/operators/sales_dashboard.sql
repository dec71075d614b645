-- The top-3 ranking with the delivered count on every row (one null row when nothing sold).
WITH g AS (
  SELECT l.product_code, l.name, l.emoji, CAST(SUM(l.qty) AS BIGINT) AS units, CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS revenue
  FROM order_lines l
  WHERE l.order_id IN (SELECT id FROM meal_orders WHERE status = 'delivered' AND order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01')
  GROUP BY l.product_code, l.name, l.emoji
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, product_code ASC NULLS LAST, name ASC NULLS LAST, emoji ASC NULLS LAST) AS rk FROM g
), c AS (
  SELECT DATE '2026-06-24' AS from_date, DATE '2026-07-01' AS to_date, CAST(COUNT(*) AS BIGINT) AS delivered_orders
  FROM meal_orders WHERE status = 'delivered' AND order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01'
)
SELECT CAST(r.rk AS INTEGER) AS rank, r.product_code, r.name, r.emoji, r.units, r.revenue, c.from_date, c.to_date, c.delivered_orders
FROM c LEFT JOIN (SELECT * FROM r WHERE rk <= 3) r ON TRUE
