SELECT * REPLACE (nullif(lower(trim(customer_city, ' ')), '') AS customer_city) FROM stg_customers
