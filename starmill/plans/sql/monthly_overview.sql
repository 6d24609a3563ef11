-- The landed files take the place of the staged tables.
-- uses: landed_customers as stg_customers, landed_sellers as stg_sellers
-- uses: landed_products as stg_products, landed_category_translation as stg_category_translation
-- uses: landed_orders as stg_orders, landed_order_items as stg_order_items
-- uses: landed_order_payments as stg_order_payments, landed_order_reviews as stg_order_reviews
-- uses: monthly_trend
SELECT r.*, ca_cumule, croissance_pct, count(*) AS nb_lignes, count(type_paiement) AS nb_payees,
       count(note_avis) AS nb_notees, count(*) FILTER (categorie_en <> 'unknown') AS nb_traduites
FROM revenue_by_month r JOIN monthly_trend USING (annee, mois) JOIN sales USING (annee, mois)
GROUP BY ALL
