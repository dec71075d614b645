-- Loyalty level from floored points (null as 0).
WITH s AS (SELECT id, COALESCE(points, 0) AS p, CAST(FLOOR(COALESCE(points, 0)) AS BIGINT) AS st FROM students)
SELECT id, st AS stars,
       CASE WHEN st >= 300 THEN 'Oro' WHEN st >= 200 THEN 'Plata' WHEN st >= 100 THEN 'Bronce' ELSE 'Inicial' END AS tier,
       CAST(CASE WHEN st >= 200 THEN 300 WHEN st >= 100 THEN 200 ELSE 100 END AS INTEGER) AS next_target,
       CAST(CASE WHEN st >= 300 THEN 0 WHEN st >= 200 THEN 300 - st WHEN st >= 100 THEN 200 - st ELSE 100 - st END AS BIGINT) AS missing,
       CAST(CASE WHEN st >= 300 THEN 100 WHEN st >= 200 THEN st - 200 WHEN st >= 100 THEN st - 100 ELSE st END AS BIGINT) AS tier_progress,
       CAST(CASE WHEN st >= 300 THEN 4 WHEN st >= 200 THEN 3 WHEN st >= 100 THEN 2 ELSE 1 END AS INTEGER) AS benefit_count,
       LEAST(100.0, CAST(p AS DOUBLE) / 3.0) AS overall_progress
FROM s
