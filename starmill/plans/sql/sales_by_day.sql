-- uses: sales
SELECT date_key, count(*) AS nb_lignes, count(DISTINCT order_id) AS nb_commandes,
       count(DISTINCT customer_id) AS nb_clients, sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales GROUP BY ALL
