SELECT * REPLACE (
    if(@blank(product_category_name), NULL, product_category_name) AS product_category_name)
FROM stg_products
