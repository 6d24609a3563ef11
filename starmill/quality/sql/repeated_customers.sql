-- uses: duplicate_keys
SELECT key_id AS customer_id, n FROM duplicate_keys WHERE table_name = 'stg_customers'
