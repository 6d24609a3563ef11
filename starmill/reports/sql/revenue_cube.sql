-- uses: sales
SELECT lpad(bin(15 - grouping(annee, etat_client, categorie_en, mode_paiement)), 4, '0') AS niveau,
       annee, etat_client AS etat, categorie_en, mode_paiement, count(*) AS nb_lignes,
       count(DISTINCT order_id) AS nb_commandes, sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales GROUP BY CUBE (annee, etat_client, categorie_en, mode_paiement) HAVING count(*) > 0
