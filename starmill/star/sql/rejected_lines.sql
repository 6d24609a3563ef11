-- uses: usable_items, usable_orders, customer_members, product_members, seller_members
WITH judged AS (
    SELECT i.*, CASE
        WHEN @blank(i.order_id) OR i.order_item_id IS NULL THEN 'missing_key'
        WHEN u.order_id IS NULL THEN 'conflicting_line'
        WHEN coalesce(abs(i.price + i.freight_value) >= 10000000000, true) THEN 'bad_amount'
        WHEN NOT EXISTS (FROM stg_orders s WHERE s.order_id = i.order_id) THEN 'no_order'
        WHEN o.order_id IS NULL THEN 'conflicting_order'
        WHEN purchased_at IS NULL THEN 'bad_purchase_time'
        WHEN year(purchased_at) NOT BETWEEN 2016 AND 2019 THEN 'outside_calendar'
        WHEN c.customer_id IS NULL THEN 'no_customer'
        WHEN p.product_id IS NULL THEN 'no_product'
        WHEN v.seller_id IS NULL THEN 'no_seller'
        WHEN statut IS NULL THEN 'no_status'
        WHEN row_number() OVER (PARTITION BY i.order_id, i.order_item_id) > 1 THEN 'exact_copy'
    END AS reason
    FROM stg_order_items i
    LEFT JOIN usable_items u ON u.order_id = i.order_id AND u.order_item_id = i.order_item_id
    LEFT JOIN usable_orders o ON o.order_id = i.order_id
    LEFT JOIN customer_members c ON c.customer_id = o.customer_id
    LEFT JOIN product_members p ON p.product_id = i.product_id
    LEFT JOIN seller_members v ON v.seller_id = i.seller_id
)
SELECT * FROM judged WHERE reason IS NOT NULL
