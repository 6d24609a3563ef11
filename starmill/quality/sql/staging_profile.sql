-- uses: row_counts, repeated_customers, repeated_products, repeated_order_items
-- uses: missing_category_count, orphan_item_count, bad_amount_count
SELECT 'rows_' || t AS check_name, n FROM row_counts
UNION ALL SELECT 'dup_customers', count(*) FROM repeated_customers
UNION ALL SELECT 'dup_products', count(*) FROM repeated_products
UNION ALL SELECT 'dup_order_items', count(*) FROM repeated_order_items
UNION ALL SELECT 'produits_sans_categorie', * FROM missing_category_count
UNION ALL SELECT 'items_sans_produit', * FROM orphan_item_count
UNION ALL SELECT 'bad_amounts', * FROM bad_amount_count
