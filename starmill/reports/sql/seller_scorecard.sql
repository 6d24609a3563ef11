-- uses: sales
WITH by_line AS (
    SELECT seller_id, etat, count(order_id) AS nb_lignes,
           coalesce(sum(montant_total), 0)::DECIMAL(18, 2) AS ca,
           count(*) FILTER (shipped_at > ship_by) AS nb_envois_tardifs,
           count(DISTINCT order_id) AS nb_commandes
    FROM seller_members LEFT JOIN sales USING (seller_id) GROUP BY ALL
), by_order AS (
    SELECT seller_id, count(*) FILTER (retard_livraison > 0) AS late,
           count(retard_livraison) AS timed, sum(note_avis) AS points, count(note_avis) AS scored
    FROM (SELECT DISTINCT seller_id, order_id, retard_livraison, note_avis FROM sales) GROUP BY ALL
)
SELECT by_line.*, @ratio(100 * late, timed) AS taux_retard_pct,
       @ratio(points, scored) AS note_moyenne
FROM by_line LEFT JOIN by_order USING (seller_id)
