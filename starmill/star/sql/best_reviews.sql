SELECT DISTINCT ON (order_id) order_id, review_score
FROM stg_order_reviews WHERE NOT @blank(order_id)
ORDER BY order_id, review_score DESC NULLS LAST
