-- Orders whose payments differ from the value of their items.
WITH i AS (SELECT order_id, COUNT(*) AS n, COALESCE(SUM(price + freight_value), 0) AS v
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1),
     p AS (SELECT order_id, COUNT(*) AS n, SUM(payment_value) AS v
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
     ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT ids.order_id, o.order_status,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS items, CAST(COALESCE(p.n, 0) AS BIGINT) AS payments,
       CAST(COALESCE(i.v, 0) AS DECIMAL(38,2)) AS items_total, CAST(COALESCE(p.v, 0) AS DECIMAL(38,2)) AS paid_total,
       CAST(COALESCE(p.v, 0) - COALESCE(i.v, 0) AS DECIMAL(38,2)) AS difference
FROM ids LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
LEFT JOIN (SELECT DISTINCT order_id, order_status FROM shop_orders) o USING (order_id)
WHERE COALESCE(p.v, 0) <> COALESCE(i.v, 0)
