-- Fractional days from purchase and from estimate to customer delivery.
WITH p AS (SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
       CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
FROM (SELECT DISTINCT * FROM shop_orders))
SELECT order_id, order_status,
       (epoch(order_delivered_customer_date) - epoch(order_purchase_timestamp)) / 86400.0 AS delivery_days,
       (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400.0 AS estimated_delay_days
FROM p WHERE order_delivered_customer_date IS NOT NULL
