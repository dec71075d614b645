-- Sign-in attempts (login, microsoft) classified against the accounts; admin address admin.cafeteria@campus.example.edu.
WITH a AS (
  SELECT *, regexp_replace(email, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS t FROM auth_attempts WHERE route IN ('login', 'microsoft')
), n AS (
  SELECT a.*,
         CASE WHEN route = 'login' THEN lower(CASE WHEN starts_with(lower(t), 'e_') AND NOT contains(t, '@') THEN t || '@campus.example.edu' ELSE t END)
              ELSE lower(t) END AS en,
         (email IS NULL OR email = '' OR (route = 'microsoft' AND (name IS NULL OR name = ''))) AS missing
  FROM a
), acct AS (
  SELECT lower(codigo) AS k, id, blocked, ROW_NUMBER() OVER (PARTITION BY lower(codigo) ORDER BY id) AS rn FROM students WHERE codigo IS NOT NULL
)
SELECT n.seq, n.route, CASE WHEN n.missing THEN NULL ELSE n.en END AS email_norm,
  CASE WHEN n.missing THEN 'missing'
       WHEN n.route = 'login' AND n.en = 'admin.cafeteria@campus.example.edu' THEN 'admin'
       WHEN n.route = 'login' AND NOT regexp_full_match(n.en, 'e_[0-9]{9,10}[a-z]@(campus\.example\.edu|campus\.example\.ed)', 'i') THEN 'bad_format'
       WHEN n.route = 'microsoft' AND NOT (suffix(n.en, '@campus.example.edu') OR suffix(n.en, '@campus.example.ed')) THEN 'domain_invalid'
       WHEN acct.id IS NULL THEN 'not_registered'
       WHEN acct.blocked THEN 'blocked' ELSE 'ok' END AS verdict,
  CASE WHEN n.missing THEN NULL ELSE acct.id END AS student_id
FROM n LEFT JOIN acct ON acct.k = n.en AND acct.rn = 1
