-- uses: sales, status_members, payment_members
WITH sizes(table_name, n_rows, n_used) AS (
    SELECT 'dim_date', count(*), (SELECT count(DISTINCT date_key) FROM sales) FROM calendar_days
    UNION ALL SELECT 'dim_customer', count(*), (SELECT count(DISTINCT customer_id) FROM sales)
    FROM customer_members
    UNION ALL SELECT 'dim_seller', count(*), (SELECT count(DISTINCT seller_id) FROM sales)
    FROM seller_members
    UNION ALL SELECT 'dim_product', count(*), (SELECT count(DISTINCT product_id) FROM sales)
    FROM product_members
    UNION ALL SELECT 'dim_order_status', count(*), (SELECT count(DISTINCT statut) FROM sales)
    FROM status_members
    UNION ALL SELECT 'dim_payment_type', count(*), (SELECT count(DISTINCT type_paiement) FROM sales)
    FROM payment_members
    UNION ALL SELECT 'fact_sales', count(*), count(*) FROM sales
)
SELECT table_name, n_rows, n_rows AS n_keys, n_used FROM sizes
