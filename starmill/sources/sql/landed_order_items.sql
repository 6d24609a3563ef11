-- uses: csv_records
SELECT f[1] AS order_id,
       @integer(f[2]) AS order_item_id,
       f[3] AS product_id,
       f[4] AS seller_id,
       f[5] AS shipping_limit_date,
       @amount(f[6]) AS price,
       @amount(f[7]) AS freight_value
FROM csv_records
WHERE dataset = 'order_items' AND fault IS NULL
