-- uses: csv_records
SELECT f[1] AS order_id,
       @integer(f[2]) AS payment_sequential,
       f[3] AS payment_type,
       @integer(f[4]) AS payment_installments,
       @amount(f[5]) AS payment_value
FROM csv_records
WHERE dataset = 'order_payments' AND fault IS NULL
