-- A verdict per unblock command.
WITH c AS (SELECT DISTINCT ON (seq) * FROM admin_commands WHERE route = 'unblock')
SELECT c.seq, c.student_id, s.id IS NOT NULL AS accepted, CASE WHEN s.id IS NULL THEN 'unknown_student' END AS reason
FROM c LEFT JOIN (SELECT DISTINCT id FROM students) s ON s.id = c.student_id
