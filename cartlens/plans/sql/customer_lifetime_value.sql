-- Retention and lifetime value by month of first purchase.
WITH i AS (SELECT order_id, SUM(price + freight_value) AS revenue FROM (SELECT DISTINCT * FROM order_items)
           WHERE price >= 0 AND freight_value >= 0 GROUP BY 1),
     q AS (SELECT customer_unique_id AS person, revenue,
                  CAST(date_trunc('month', CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS month
           FROM (SELECT DISTINCT * FROM shop_orders) JOIN i USING (order_id)
           JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) USING (customer_id)
           WHERE order_status NOT IN ('canceled', 'unavailable')),
     f AS (SELECT person, MIN(month) AS cohort FROM q WHERE month IS NOT NULL GROUP BY 1),
     c AS (SELECT cohort, COUNT(*) AS people FROM f GROUP BY 1),
     m AS (SELECT cohort, people, UNNEST(range(0, date_diff('month', cohort, (SELECT MAX(month) FROM q)) + 1)) AS k FROM c),
     a AS (SELECT cohort, date_diff('month', cohort, month) AS k, COUNT(DISTINCT person) AS active, SUM(revenue) AS revenue
           FROM q JOIN f USING (person) WHERE month IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT cohort, k, people, COALESCE(active, 0) AS active, COALESCE(revenue, 0) AS revenue,
                  SUM(COALESCE(revenue, 0)) OVER (PARTITION BY cohort ORDER BY k) AS total
           FROM m LEFT JOIN a USING (cohort, k))
SELECT cohort AS cohort_month, CAST(k AS INTEGER) AS month_number, people AS cohort_customers, active AS active_customers,
       CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(total AS DECIMAL(38,2)) AS cumulative_revenue,
       active / people AS retention_rate, CAST(total AS DOUBLE) / people AS lifetime_value
FROM r
