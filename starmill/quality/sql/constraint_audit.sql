-- uses: customer_members, seller_members, product_members, timed_orders
WITH pairs AS (
    FROM stg_order_items JOIN timed_orders USING (order_id)
    WHERE NOT @blank(order_id) AND purchased_at IS NOT NULL
), checks(table_name, check_name, n_violations) AS (
    SELECT 'dim_customer', 'unique', count(DISTINCT customer_id) FILTER (NOT @blank(customer_id))
    FROM customer_candidates ANTI JOIN customer_members USING (customer_id)
    UNION ALL SELECT 'dim_seller', 'unique',
        count(DISTINCT seller_id) FILTER (NOT @blank(seller_id))
    FROM seller_candidates ANTI JOIN seller_members USING (seller_id)
    UNION ALL
    SELECT 'dim_product', 'unique', count(DISTINCT product_id) FILTER (NOT @blank(product_id))
    FROM product_candidates ANTI JOIN product_members USING (product_id)
    UNION ALL SELECT 'dim_product', 'not_null', count(*)
    FROM product_candidates WHERE @blank(product_id)
    UNION ALL SELECT 'fact_sales', 'unique', count(order_item_id)
    FROM (SELECT order_id, order_item_id FROM pairs GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fact_sales', 'not_null', count(*)
    FROM pairs WHERE order_item_id IS NULL OR price IS NULL OR freight_value IS NULL
    UNION ALL SELECT 'fact_sales', 'amount_range', count(*)
    FROM pairs WHERE abs(price + freight_value) >= 10000000000
    UNION ALL SELECT 'fact_sales', 'fk_date', count(*)
    FROM pairs WHERE year(purchased_at) NOT BETWEEN 2016 AND 2019
    UNION ALL SELECT 'fact_sales', 'fk_customer', count(*)
    FROM pairs ANTI JOIN customer_members USING (customer_id)
    UNION ALL SELECT 'fact_sales', 'fk_product', count(*)
    FROM pairs ANTI JOIN product_members USING (product_id)
    UNION ALL SELECT 'fact_sales', 'fk_seller', count(*)
    FROM pairs ANTI JOIN seller_members USING (seller_id)
    UNION ALL SELECT 'fact_sales', 'fk_status', count(*) FROM pairs WHERE statut IS NULL
)
SELECT *, n_violations = 0 AS passed FROM checks
