WITH held AS (
    SELECT 'item_product' AS relation, product_id AS id,
           id IN (SELECT product_id FROM stg_products) AS known
    FROM stg_order_items
    UNION ALL SELECT 'item_seller', seller_id, seller_id IN (SELECT seller_id FROM stg_sellers)
    FROM stg_order_items
    UNION ALL SELECT 'item_order', order_id, order_id IN (SELECT order_id FROM stg_orders)
    FROM stg_order_items
    UNION ALL SELECT 'order_customer', customer_id,
                     customer_id IN (SELECT customer_id FROM stg_customers)
    FROM stg_orders
    UNION ALL SELECT 'payment_order', order_id, order_id IN (SELECT order_id FROM stg_orders)
    FROM stg_order_payments
    UNION ALL SELECT 'review_order', order_id, order_id IN (SELECT order_id FROM stg_orders)
    FROM stg_order_reviews
)
SELECT relation, CASE WHEN NOT @blank(id) THEN id END AS missing_id, count(*) AS n_rows
FROM held WHERE @blank(id) OR known IS NOT TRUE GROUP BY ALL
