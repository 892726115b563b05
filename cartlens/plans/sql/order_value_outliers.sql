-- Orders whose value lies beyond three interquartile distances from their category's quartiles.
WITH v AS (
       SELECT i.order_id, COALESCE(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
              SUM(i.price + i.freight_value) AS order_value
       FROM (SELECT DISTINCT * FROM order_items) i
       JOIN products p ON i.product_id = p.product_id
       LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
       WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
       GROUP BY ALL),
     q AS (
       SELECT category, CAST(QUANTILE_CONT(CAST(order_value AS DOUBLE), 0.25) AS DECIMAL(20,4)) AS q1,
              CAST(QUANTILE_CONT(CAST(order_value AS DOUBLE), 0.75) AS DECIMAL(20,4)) AS q3
       FROM v GROUP BY category)
SELECT v.order_id, v.category, o.order_status, CAST(v.order_value AS DECIMAL(38,2)) AS order_value,
       CAST(q1 - 3 * (q3 - q1) AS DECIMAL(38,4)) AS range_low, CAST(q3 + 3 * (q3 - q1) AS DECIMAL(38,4)) AS range_high
FROM v JOIN q ON v.category = q.category
LEFT JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) o ON v.order_id = o.order_id
WHERE v.order_value < q1 - 3 * (q3 - q1) OR v.order_value > q3 + 3 * (q3 - q1)
