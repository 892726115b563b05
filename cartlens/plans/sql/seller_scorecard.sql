-- Delivered sales, late deliveries and review scores of every seller.
WITH o AS (SELECT DISTINCT order_id,
                  COALESCE(CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END
                         > CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END, FALSE) AS late
           FROM shop_orders WHERE order_status = 'delivered'),
     i AS (SELECT DISTINCT * FROM order_items),
     sold AS (SELECT i.seller_id, COUNT(DISTINCT o.order_id) AS orders, COUNT(*) AS items_sold,
                     SUM(price + freight_value) AS revenue, COUNT(DISTINCT CASE WHEN late THEN o.order_id END) AS late_orders
              FROM i JOIN o USING (order_id) GROUP BY 1),
     scored AS (SELECT seller_id, AVG(review_score) AS score
                FROM (SELECT DISTINCT i.seller_id, r.review_id, r.order_id, r.review_score
                      FROM order_reviews r JOIN o USING (order_id) JOIN i USING (order_id)
                      WHERE r.review_score BETWEEN 1 AND 5) GROUP BY 1)
SELECT s.seller_id, s.seller_state, COALESCE(orders, 0) AS orders, COALESCE(items_sold, 0) AS items_sold,
       CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue, COALESCE(late_orders, 0) AS late_orders,
       score AS average_review_score
FROM sellers s LEFT JOIN sold USING (seller_id) LEFT JOIN scored USING (seller_id)
