-- Ingredients by name then id, classed empty, low or ok.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name, stock, low_stock_threshold,
       CASE WHEN stock = 0 THEN 'empty' WHEN COALESCE(stock, 0) <= COALESCE(low_stock_threshold, 0) THEN 'low' ELSE 'ok' END AS status
FROM ingredients
