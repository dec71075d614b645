-- Every stored order row with its declared columns.
SELECT CAST(id AS BIGINT) AS id, order_code, student_codigo, student_name, CAST(total AS DECIMAL(18,2)) AS total, status, order_date, created_at
FROM meal_orders
