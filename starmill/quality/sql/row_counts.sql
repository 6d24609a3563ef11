UNPIVOT (SELECT
    (SELECT count(*) FROM stg_customers) AS customers,
    (SELECT count(*) FROM stg_orders) AS orders,
    (SELECT count(*) FROM stg_order_items) AS order_items,
    (SELECT count(*) FROM stg_products) AS products,
    (SELECT count(*) FROM stg_sellers) AS sellers,
    (SELECT count(*) FROM stg_order_payments) AS payments,
    (SELECT count(*) FROM stg_order_reviews) AS reviews
) ON COLUMNS(*) INTO NAME t VALUE n
