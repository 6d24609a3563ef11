-- uses: csv_records
SELECT f[1] AS seller_id,
       f[2] AS seller_zip_code_prefix,
       f[3] AS seller_city,
       f[4] AS seller_state
FROM csv_records
WHERE dataset = 'sellers' AND fault IS NULL
