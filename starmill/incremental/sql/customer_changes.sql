SELECT DISTINCT change_id, op, changed_at, customer_id,
       CASE WHEN NOT @blank(customer_unique_id) THEN customer_unique_id END AS customer_unique_id,
       nullif(trim(customer_zip_code_prefix, ' '), '') AS code_postal,
       nullif(lower(trim(customer_city, ' ')), '') AS ville,
       nullif(upper(trim(customer_state, ' ')), '') AS etat
FROM cdc_customers WHERE NOT @blank(customer_id)
