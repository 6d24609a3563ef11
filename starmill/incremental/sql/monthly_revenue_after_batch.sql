-- uses: sales_after_batch
SELECT batch_no, annee, mois, statut, count(DISTINCT order_id) AS nb_commandes,
       count(*) AS nb_lignes, sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales_after_batch GROUP BY ALL
