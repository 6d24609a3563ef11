-- uses: sales
SELECT etat_client AS etat, count(DISTINCT customer_id) AS nb_clients,
       sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales GROUP BY ALL
