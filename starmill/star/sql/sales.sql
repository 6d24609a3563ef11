-- The fact's rows with the attributes of their dimensions.
-- uses: sellable_items, usable_orders, customer_members, calendar_days, main_payments, best_reviews
SELECT i.*, d.*, customer_id, customer_unique_id,
       c.code_postal AS code_postal_client, c.ville AS ville_client, c.etat AS etat_client,
       statut, purchased_at, shipped_at, delivered_at, estimated_at,
       (delivered_at::DATE - purchased_at::DATE)::INTEGER AS delai_livraison,
       (delivered_at::DATE - estimated_at::DATE)::INTEGER AS retard_livraison,
       type_paiement, coalesce(type_paiement, 'non renseigne') AS mode_paiement,
       review_score AS note_avis
FROM sellable_items i
JOIN usable_orders USING (order_id)
JOIN customer_members c USING (customer_id)
JOIN calendar_days d ON full_date = purchased_at::DATE
LEFT JOIN main_payments USING (order_id)
LEFT JOIN best_reviews USING (order_id)
WHERE statut IS NOT NULL
