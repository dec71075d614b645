-- Page numbers (size 6, requested page 0) of each student's ten newest orders.
WITH r AS (
  SELECT LOWER(student_codigo) AS student_key, id,
         ROW_NUMBER() OVER (PARTITION BY LOWER(student_codigo) ORDER BY created_at DESC, id DESC) AS pos
  FROM meal_orders WHERE student_codigo IS NOT NULL
), k AS (
  SELECT *, COUNT(*) OVER (PARTITION BY student_key) AS m FROM r WHERE pos <= 10
)
SELECT student_key, id, CAST(pos AS INTEGER) AS position, CAST((pos - 1) // 6 AS INTEGER) AS page,
       CAST(CEIL(m / 6.0) AS INTEGER) AS page_count, 0 AS shown_page, ((pos - 1) // 6) = 0 AS on_shown_page
FROM k
