WITH cells(table_name, row_id, old_value) AS (
    SELECT 'stg_customers', customer_id, customer_city FROM stg_customers
    UNION ALL SELECT 'stg_sellers', seller_id, seller_city FROM stg_sellers
    UNION ALL SELECT 'stg_products', product_id, product_category_name FROM stg_products
)
SELECT *, CASE WHEN @blank(old_value) THEN NULL WHEN table_name = 'stg_products' THEN old_value
               ELSE lower(trim(old_value, ' ')) END AS new_value,
       new_value IS DISTINCT FROM old_value AS changed
FROM cells
