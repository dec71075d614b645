-- New stock items from add_ingredient commands in seq order, with defaults and new ids after max(id).
WITH c AS (SELECT DISTINCT ON (seq) * FROM admin_commands WHERE route = 'add_ingredient'),
pre AS (
  SELECT c.*, CASE WHEN c.name IS NULL OR c.name = '' OR c.qty IS NULL THEN 'incomplete'
                   WHEN c.qty < 0 THEN 'invalid_stock'
                   WHEN c.low_stock_threshold < 0 THEN 'invalid_threshold'
                   WHEN c.name IN (SELECT name FROM ingredients WHERE name IS NOT NULL) THEN 'duplicate_name' END AS pre
  FROM c
), firsts AS (SELECT name, MIN(seq) AS s FROM pre WHERE pre IS NULL GROUP BY name),
v AS (SELECT pre.*, COALESCE(pre.pre, CASE WHEN pre.seq <> firsts.s THEN 'duplicate_name' END) AS reason
      FROM pre LEFT JOIN firsts ON firsts.name = pre.name),
n AS (SELECT seq, (SELECT MAX(id) FROM ingredients) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id FROM v WHERE reason IS NULL)
SELECT v.seq, v.name, v.reason IS NULL AS accepted, v.reason, n.new_id,
       CASE WHEN v.reason IS NULL THEN CASE WHEN v.unit IS NULL OR v.unit = '' THEN 'unidades' ELSE v.unit END END AS unit,
       CASE WHEN v.reason IS NULL THEN CAST(CASE WHEN COALESCE(v.low_stock_threshold, 0) = 0 THEN 5 ELSE v.low_stock_threshold END AS INTEGER) END AS low_stock_threshold
FROM v LEFT JOIN n ON n.seq = v.seq
