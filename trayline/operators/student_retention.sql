-- Monthly cohorts of students by first delivered order, with those who order in each later month.
WITH o AS (
  SELECT LOWER(student_codigo) AS student, CAST(DATE_TRUNC('month', order_date) AS DATE) AS m, total
  FROM meal_orders WHERE status = 'delivered' AND order_date IS NOT NULL AND student_codigo IS NOT NULL
), f AS (SELECT student, MIN(m) AS cohort_month FROM o GROUP BY student),
size AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month, CAST(DATE_DIFF('month', f.cohort_month, o.m) AS INTEGER) AS months_later, s.cohort_size,
       COUNT(DISTINCT o.student) AS students, COUNT(*) AS orders, CAST(SUM(COALESCE(o.total, 0)) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT o.student) / s.cohort_size AS share
FROM o JOIN f ON f.student = o.student JOIN size s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, o.m, s.cohort_size
