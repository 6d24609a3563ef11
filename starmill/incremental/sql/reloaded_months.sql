-- uses: sales_after_batch
WITH stored AS (
    SELECT *, annee = 2017 AND mois >= 11 AS reloaded FROM sales_after_batch
    WHERE batch_no = if(reloaded, 3, 0)
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY order_id, order_item_id)
)
SELECT annee, mois, reloaded, count(*) AS nb_lignes,
       count(*) FILTER (statut = 'delivered') AS nb_livrees,
       sum(montant_total)::DECIMAL(18, 2) AS ca
FROM stored GROUP BY ALL
