-- Menu card texts per product (preview 60 characters).
SELECT product_code,
       upper(substring(category, 1, 1)) || substring(category, 2) AS category_title,
       CASE category WHEN 'sandwiches' THEN 'Sándwich' WHEN 'bebidas' THEN 'Bebida' WHEN 'snacks' THEN 'Snack' ELSE 'Producto' END AS category_label,
       'S/ ' || CAST(price AS VARCHAR) AS price_text,
       CASE WHEN description IS NULL OR description = '' THEN 'Pregunta en la barra qué lleva hoy.' ELSE description END AS description_text,
       CASE WHEN description IS NULL OR description = '' THEN NULL
            WHEN length(description) > 60 THEN substring(description, 1, 60) || '.' ELSE description END AS preview
FROM products
