-- Non-admin accounts whose lower-cased name or id text contains 'ma' literally.
SELECT id, name FROM students
WHERE (is_admin IS NULL OR NOT is_admin)
  AND (COALESCE(contains(lower(name), 'ma'), FALSE) OR contains(CAST(id AS VARCHAR), 'ma'))
