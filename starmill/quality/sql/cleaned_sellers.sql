SELECT * REPLACE (nullif(lower(trim(seller_city, ' ')), '') AS seller_city) FROM stg_sellers
