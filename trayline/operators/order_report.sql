-- Ticket and card texts per order at 2026-07-01 00:00 UTC.
WITH l AS (
  SELECT order_id,
         string_agg(COALESCE(emoji, '') || ' ' || COALESCE(name, '') || ' ×' || COALESCE(CAST(qty AS VARCHAR), ''), ' | ' ORDER BY id) AS summary,
         LIST('S/ ' || CAST(CAST(COALESCE(subtotal, qty * unit_price) AS DECIMAL(18,2)) AS VARCHAR) ORDER BY id) AS amounts
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
), o AS (
  SELECT *, regexp_split_to_array(regexp_replace(student_name, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+') AS w,
         EPOCH_US(TIMESTAMPTZ '2026-07-01 00:00:00+00') - EPOCH_US(created_at) AS diff
  FROM meal_orders
)
SELECT o.id,
  CASE WHEN o.student_name IS NULL THEN ''
       WHEN len(o.w) >= 4 THEN o.w[1] || ' ' || o.w[3]
       WHEN len(o.w) >= 2 THEN o.w[1] || ' ' || o.w[2]
       ELSE COALESCE(o.w[1], '') END AS short_name,
  'S/ ' || CAST(COALESCE(o.total, 0)::DECIMAL(18,2) AS VARCHAR) AS total_text,
  CASE o.status WHEN 'pending' THEN '⏳ Pendiente' WHEN 'ready' THEN '✅ Listo' WHEN 'delivered' THEN '📦 Entregado'
       WHEN 'cancelled' THEN '❌ Cancelado' WHEN 'noshow' THEN '⚠️ No Recogido' ELSE o.status END AS status_label,
  COALESCE(l.summary, '') AS line_summary,
  COALESCE(l.amounts, []) AS line_amounts,
  strftime(o.created_at, '%Y-%m-%d') AS date_text, strftime(o.created_at, '%H:%M') AS time_text,
  CASE WHEN FLOOR(o.diff / 60000000.0) >= 1 THEN 'Hace ' || CAST(CAST(FLOOR(o.diff / 60000000.0) AS BIGINT) AS VARCHAR) || ' min'
       ELSE 'Hace ' || CAST(CAST(FLOOR((o.diff - CAST(TRUNC(o.diff / 60000000.0) AS BIGINT) * 60000000) / 1000000.0) AS BIGINT) AS VARCHAR) || 's' END AS age_text
FROM o LEFT JOIN l ON l.order_id = o.id
