-- Orders not delivered, noshow or cancelled, with minutes waited at 2026-07-01 00:00 UTC and urgency.
WITH q AS (
  SELECT id, order_code, status,
         CAST(FLOOR((EPOCH_US(TIMESTAMPTZ '2026-07-01 00:00:00+00') - EPOCH_US(created_at)) / 60000000.0) AS BIGINT) AS minutes_waited
  FROM meal_orders WHERE status IS NULL OR status NOT IN ('delivered', 'noshow', 'cancelled')
)
SELECT id, order_code, status, minutes_waited,
       CASE WHEN status IN ('pending', 'preparing') AND minutes_waited >= 10 THEN 'high'
            WHEN status IN ('pending', 'preparing') AND minutes_waited >= 5 THEN 'medium' END AS urgency
FROM q
