-- uses: timed_orders
SELECT 'price_not_positive' AS rule, order_id AS row_id, order_item_id AS item_no
FROM stg_order_items WHERE price <= 0
UNION ALL SELECT 'freight_negative', order_id, order_item_id
FROM stg_order_items WHERE freight_value < 0
UNION ALL SELECT 'no_category', product_id, NULL
FROM stg_products WHERE @blank(product_category_name)
UNION ALL SELECT 'unreadable_number', product_id, NULL
FROM stg_products WHERE len([
    t FOR t IN [product_weight_g, product_length_cm, product_height_cm, product_width_cm,
                product_photos_qty]
    IF NOT @blank(t) AND @measure(t) IS NULL]) > 0
UNION ALL SELECT 'unreadable_time', order_id, NULL FROM timed_orders WHERE n_unreadable > 0
UNION ALL SELECT 'times_out_of_order', order_id, NULL
FROM timed_orders
WHERE approved_at < purchased_at OR shipped_at < greatest(purchased_at, approved_at)
   OR delivered_at < greatest(purchased_at, approved_at, shipped_at)
UNION ALL SELECT 'delivered_without_time', order_id, NULL
FROM timed_orders WHERE statut = 'delivered' AND delivered_at IS NULL
UNION ALL SELECT 'score_out_of_range', review_id, NULL
FROM stg_order_reviews WHERE review_score < 1 OR review_score > 5
