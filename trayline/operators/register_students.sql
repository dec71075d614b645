-- Sign-up requests validated in seq order; the first passing request per address is accepted and numbered after max(id).
WITH r AS (
  SELECT *, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) AS en FROM auth_attempts WHERE route = 'register'
), known AS (SELECT DISTINCT lower(codigo) AS k FROM students WHERE codigo IS NOT NULL),
pre AS (
  SELECT r.seq, r.en,
    CASE WHEN r.email IS NULL OR r.email = '' OR r.name IS NULL OR r.name = '' THEN 'missing'
         WHEN NOT (suffix(r.en, '@campus.example.edu') OR suffix(r.en, '@campus.example.ed')) THEN 'domain_invalid'
         WHEN NOT regexp_full_match(r.en, 'e_[0-9]{9,10}[a-z]@(campus\.example\.edu|campus\.example\.ed)', 'i') THEN 'bad_format'
         WHEN known.k IS NOT NULL THEN 'already_registered' END AS reason
  FROM r LEFT JOIN known ON known.k = r.en
), firsts AS (SELECT en, MIN(seq) AS s FROM pre WHERE reason IS NULL GROUP BY en),
v AS (
  SELECT pre.seq, pre.en, COALESCE(pre.reason, CASE WHEN pre.seq = firsts.s THEN 'accepted' ELSE 'already_registered' END) AS verdict
  FROM pre LEFT JOIN firsts ON firsts.en = pre.en
)
SELECT v.seq, v.en AS email_norm, v.verdict,
       CASE WHEN v.verdict = 'accepted' THEN (SELECT MAX(id) FROM students) + ROW_NUMBER() OVER (PARTITION BY v.verdict = 'accepted' ORDER BY v.seq) END AS new_id
FROM v
