SELECT count(*) FILTER (price <= 0 OR freight_value < 0) AS n FROM stg_order_items
