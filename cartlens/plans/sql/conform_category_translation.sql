-- Category translation with the warehouse column names.
SELECT product_category_name AS category_name_portuguese, product_category_name_english AS category_name_english
FROM category_translation
