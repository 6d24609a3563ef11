SELECT DISTINCT seller_id,
       nullif(trim(seller_zip_code_prefix, ' '), '') AS code_postal,
       nullif(lower(trim(seller_city, ' ')), '') AS ville,
       nullif(upper(trim(seller_state, ' ')), '') AS etat
FROM stg_sellers
