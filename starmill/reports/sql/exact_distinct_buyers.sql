-- The true counts that the sketches estimate.
-- uses: sales
SELECT ['month_state', 'month', 'state', 'all'][grouping(mois_achat, etat) + 1] AS niveau,
       mois_achat, etat, count(*) AS nb_lignes, count(DISTINCT order_id) AS nb_commandes,
       count(DISTINCT customer_unique_id) AS nb_personnes
FROM (SELECT *, date_trunc('month', full_date)::DATE AS mois_achat, etat_client AS etat FROM sales)
GROUP BY CUBE (mois_achat, etat) HAVING count(*) > 0
