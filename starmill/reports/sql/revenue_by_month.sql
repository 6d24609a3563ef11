-- uses: sales
SELECT annee, mois, nom_mois, count(DISTINCT order_id) AS nb_commandes,
       sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales GROUP BY ALL
