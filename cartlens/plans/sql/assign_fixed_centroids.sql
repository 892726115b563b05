-- Each person with the id of the nearest of the four fixed points.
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
                    CAST(frequency AS BIGINT) AS frequency, CAST(monetary AS DECIMAL(38,2)) AS monetary FROM pp),
     cap AS (SELECT quantile_cont(frequency, 0.99) AS cap FROM rfm),
     t AS (SELECT customer_unique_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
                  CAST(monetary AS DOUBLE) AS monetary,
                  CASE WHEN frequency > (SELECT cap FROM cap) THEN (SELECT cap FROM cap) ELSE CAST(frequency AS DOUBLE) END AS frequency_capped
           FROM rfm),
     l AS (SELECT *, ln(1 + frequency_capped) AS frequency_log, ln(1 + monetary) AS monetary_log FROM t),
     s AS (SELECT AVG(recency) AS mr, COALESCE(NULLIF(STDDEV_POP(recency), 0), 1) AS sr,
                  AVG(frequency_log) AS mf, COALESCE(NULLIF(STDDEV_POP(frequency_log), 0), 1) AS sf,
                  AVG(monetary_log) AS mm, COALESCE(NULLIF(STDDEV_POP(monetary_log), 0), 1) AS sm FROM l),
     f AS (SELECT l.*, (recency - mr) / sr AS recency_scaled, (frequency_log - mf) / sf AS frequency_scaled,
                  (monetary_log - mm) / sm AS monetary_scaled FROM l, s),
     lab AS (SELECT f.*, CASE WHEN (power(recency_scaled - (-0.5), 2) + power(frequency_scaled - (1), 2) + power(monetary_scaled - (1), 2)) <= LEAST(power(recency_scaled - (-0.3), 2) + power(frequency_scaled - (0), 2) + power(monetary_scaled - (0.2), 2), power(recency_scaled - (1.5), 2) + power(frequency_scaled - (-0.5), 2) + power(monetary_scaled - (-0.5), 2), power(recency_scaled - (-0.3), 2) + power(frequency_scaled - (-1), 2) + power(monetary_scaled - (-1), 2)) THEN 0 WHEN (power(recency_scaled - (-0.3), 2) + power(frequency_scaled - (0), 2) + power(monetary_scaled - (0.2), 2)) <= LEAST(power(recency_scaled - (1.5), 2) + power(frequency_scaled - (-0.5), 2) + power(monetary_scaled - (-0.5), 2), power(recency_scaled - (-0.3), 2) + power(frequency_scaled - (-1), 2) + power(monetary_scaled - (-1), 2)) THEN 1 WHEN (power(recency_scaled - (1.5), 2) + power(frequency_scaled - (-0.5), 2) + power(monetary_scaled - (-0.5), 2)) <= (power(recency_scaled - (-0.3), 2) + power(frequency_scaled - (-1), 2) + power(monetary_scaled - (-1), 2)) THEN 2 ELSE 3 END AS cluster FROM f)
SELECT customer_unique_id, CAST(cluster AS INTEGER) AS cluster FROM lab
