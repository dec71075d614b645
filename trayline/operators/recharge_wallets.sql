-- Accepted top-ups per student and the new balance.
WITH c AS (SELECT DISTINCT ON (seq) * FROM admin_commands WHERE route = 'recharge'),
ok AS (SELECT c.* FROM c JOIN (SELECT DISTINCT id FROM students) s ON s.id = c.student_id WHERE c.amount > 0),
g AS (SELECT student_id, COUNT(*) AS recharges, SUM(amount) AS added FROM ok GROUP BY student_id)
SELECT g.student_id, CAST(g.recharges AS BIGINT) AS recharges, CAST(g.added AS DECIMAL(18,2)) AS added,
       CAST(COALESCE(s.wallet_balance, 0) + g.added AS DECIMAL(18,2)) AS wallet_balance
FROM g JOIN students s ON s.id = g.student_id
