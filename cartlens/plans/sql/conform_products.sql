-- Raw products in the warehouse schema: counts from text (half to even), sizes as decimal(10,2).
SELECT product_id, product_category_name,
       CASE WHEN regexp_full_match(product_name_lenght, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN CAST(round_even(CAST(trim(product_name_lenght) AS DECIMAL(38,10)), 0) AS INTEGER) END AS product_name_length,
       CASE WHEN regexp_full_match(product_description_lenght, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN CAST(round_even(CAST(trim(product_description_lenght) AS DECIMAL(38,10)), 0) AS INTEGER) END AS product_description_length,
       CASE WHEN regexp_full_match(product_photos_qty, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
            THEN CAST(round_even(CAST(trim(product_photos_qty) AS DECIMAL(38,10)), 0) AS INTEGER) END AS product_photos_qty,
       TRY_CAST(ROUND(CAST(product_weight_g AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS product_weight_g,
       TRY_CAST(ROUND(CAST(product_length_cm AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS product_length_cm,
       TRY_CAST(ROUND(CAST(product_height_cm AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS product_height_cm,
       TRY_CAST(ROUND(CAST(product_width_cm AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS product_width_cm
FROM products
