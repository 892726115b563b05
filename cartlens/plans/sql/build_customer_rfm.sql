-- Per person recency, frequency and monetary value over qualifying orders.
WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM customers),
     i AS (SELECT DISTINCT * FROM order_items),
     a AS (SELECT order_id, SUM(price + freight_value) AS rev FROM i
           WHERE price >= 0 AND freight_value >= 0 GROUP BY order_id),
     q AS (SELECT o.order_id, c.customer_unique_id, CAST((CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS d, a.rev
           FROM o JOIN a ON o.order_id = a.order_id JOIN c ON o.customer_id = c.customer_id
           WHERE o.order_status NOT IN ('canceled', 'unavailable') AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) IS NOT NULL),
     pp AS (SELECT customer_unique_id, MAX(d) AS last_d, COUNT(DISTINCT order_id) AS frequency, SUM(rev) AS monetary
            FROM q GROUP BY 1),
     rfm AS (SELECT customer_unique_id,
                    CAST(date_diff('day', last_d, (SELECT MAX(last_d) FROM pp) + INTERVAL 1 DAY) AS INTEGER) AS recency,
                    CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,2)) AS monetary FROM pp)
SELECT * FROM rfm
