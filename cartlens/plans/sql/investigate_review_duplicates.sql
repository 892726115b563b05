-- Every review row whose review id occurs in two or more rows.
SELECT r.* FROM order_reviews r
WHERE r.review_id IN (SELECT review_id FROM order_reviews GROUP BY review_id HAVING COUNT(*) >= 2)
ORDER BY r.review_id
