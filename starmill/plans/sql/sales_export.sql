-- uses: sales
SELECT order_id, order_item_id, full_date, annee, mois, est_weekend, customer_id,
       customer_unique_id, ville_client, etat_client, seller_id, ville_vendeur, etat_vendeur,
       product_id, categorie_en, poids_g, statut, (statut = 'delivered')::INTEGER AS est_livree,
       mode_paiement, prix_unitaire, frais_port, montant_total, delai_livraison, retard_livraison,
       note_avis
FROM sales
