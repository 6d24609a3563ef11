-- uses: csv_records
SELECT f[1] AS product_id,
       f[2] AS product_category_name,
       f[3] AS product_name_lenght,
       f[4] AS product_description_lenght,
       f[5] AS product_photos_qty,
       f[6] AS product_weight_g,
       f[7] AS product_length_cm,
       f[8] AS product_height_cm,
       f[9] AS product_width_cm
FROM csv_records
WHERE dataset = 'products' AND fault IS NULL
