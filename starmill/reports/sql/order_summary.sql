-- uses: sales
SELECT order_id, date_key, customer_id, statut, type_paiement, delai_livraison, retard_livraison,
       note_avis, count(*) AS nb_articles, count(DISTINCT product_id) AS nb_produits,
       count(DISTINCT seller_id) AS nb_vendeurs, sum(prix_unitaire)::DECIMAL(18, 2) AS total_prix,
       sum(frais_port)::DECIMAL(18, 2) AS total_port, sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales GROUP BY ALL
