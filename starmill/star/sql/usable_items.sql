SELECT * FROM (SELECT DISTINCT * FROM stg_order_items)
WHERE NOT @blank(order_id) AND order_item_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) = 1
