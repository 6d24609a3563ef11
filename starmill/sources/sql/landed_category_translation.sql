-- uses: csv_records
SELECT f[1] AS product_category_name,
       f[2] AS product_category_name_english
FROM csv_records
WHERE dataset = 'category_translation' AND fault IS NULL
