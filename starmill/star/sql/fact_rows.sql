-- uses: sales
SELECT order_id, order_item_id, date_key, 1 AS quantite, prix_unitaire, frais_port, montant_total,
       delai_livraison, retard_livraison, note_avis,
       customer_id, product_id, seller_id, statut, type_paiement
FROM sales
