WITH keyed AS (
    SELECT 'stg_order_items' AS table_name, order_id AS key_id, order_item_id AS key_no,
           dense_rank() OVER (ORDER BY t) AS version
    FROM stg_order_items t
    UNION ALL SELECT 'stg_orders', order_id, NULL, dense_rank() OVER (ORDER BY t) FROM stg_orders t
    UNION ALL SELECT 'stg_customers', customer_id, NULL, dense_rank() OVER (ORDER BY t)
    FROM stg_customers t
    UNION ALL SELECT 'stg_products', product_id, NULL, dense_rank() OVER (ORDER BY t)
    FROM stg_products t
    UNION ALL SELECT 'stg_sellers', seller_id, NULL, dense_rank() OVER (ORDER BY t)
    FROM stg_sellers t
)
SELECT table_name, key_id, key_no, count(*) AS n, count(DISTINCT version) AS n_versions
FROM keyed GROUP BY ALL HAVING n > 1
