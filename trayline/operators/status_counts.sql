-- All-time counts of four statuses, exact match.
SELECT CAST(COUNT(*) FILTER (WHERE status = 'pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE status = 'ready') AS BIGINT) AS ready,
       CAST(COUNT(*) FILTER (WHERE status = 'delivered') AS BIGINT) AS delivered,
       CAST(COUNT(*) FILTER (WHERE status = 'noshow') AS BIGINT) AS noshow
FROM meal_orders
