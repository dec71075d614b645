-- Profile of each distinct checkout code, matched ignoring case, lowest id winning.
WITH k AS (SELECT DISTINCT student_codigo AS key FROM checkout_requests WHERE student_codigo IS NOT NULL),
a AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY lower(codigo) ORDER BY id) AS rn FROM students WHERE codigo IS NOT NULL)
SELECT k.key, a.id IS NOT NULL AS found, a.id AS student_id, a.name,
       CASE WHEN a.id IS NOT NULL THEN COALESCE(a.wallet_balance, 0)::DECIMAL(18,2) END AS wallet_balance,
       CASE WHEN a.id IS NOT NULL THEN COALESCE(a.points, 0)::DECIMAL(18,2) END AS points, a.blocked
FROM k LEFT JOIN a ON lower(k.key) = lower(a.codigo) AND a.rn = 1
