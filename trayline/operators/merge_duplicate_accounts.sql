-- Login codes held by several accounts in different letter case: the account that stays, the summed balances, and orders readdressed.
WITH g AS (
  SELECT LOWER(codigo) AS k, MIN(id) AS student_id, ARG_MIN(codigo, id) AS codigo, COUNT(*) AS accounts,
         SUM(COALESCE(wallet_balance, 0)) AS w, SUM(COALESCE(points, 0)) AS p, SUM(COALESCE(total_spent, 0)) AS t
  FROM students WHERE codigo IS NOT NULL GROUP BY LOWER(codigo) HAVING COUNT(*) > 1
)
SELECT g.student_id, g.codigo, g.accounts, CAST(w AS DECIMAL(18,2)) AS wallet_balance, CAST(p AS DECIMAL(18,2)) AS points,
       CAST(t AS DECIMAL(18,2)) AS total_spent,
       (SELECT COUNT(*) FROM meal_orders o WHERE LOWER(o.student_codigo) = g.k AND o.student_codigo <> g.codigo) AS orders_changed
FROM g
