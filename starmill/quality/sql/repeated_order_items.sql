-- uses: duplicate_keys
SELECT key_id AS order_id, key_no AS order_item_id, n
FROM duplicate_keys WHERE table_name = 'stg_order_items'
