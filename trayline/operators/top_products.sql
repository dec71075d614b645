-- Top 3 line identities by units in delivered orders, 2026-06-24 to 2026-07-01 (the default eight-day range at as_of 2026-07-01).
WITH g AS (
  SELECT l.product_code, l.name, l.emoji, CAST(SUM(l.qty) AS BIGINT) AS units, CAST(SUM(l.subtotal) AS DECIMAL(18,2)) AS revenue
  FROM order_lines l
  WHERE l.order_id IN (SELECT id FROM meal_orders WHERE status = 'delivered' AND order_date BETWEEN DATE '2026-06-24' AND DATE '2026-07-01')
  GROUP BY l.product_code, l.name, l.emoji
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY units DESC NULLS LAST, product_code ASC NULLS LAST, name ASC NULLS LAST, emoji ASC NULLS LAST) AS rk FROM g
)
SELECT CAST(rk AS INTEGER) AS rank, product_code, name, emoji, units, revenue,
       CAST(100.0 * units / CASE WHEN (SELECT units FROM r WHERE rk = 1) = 0 THEN 1 ELSE (SELECT units FROM r WHERE rk = 1) END AS DOUBLE) AS pct_of_leader
FROM r WHERE rk <= 3
