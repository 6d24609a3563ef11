-- uses: sales_after_batch
WITH versions AS (
    SELECT order_id, order_item_id, date_key, customer_id, statut, delai_livraison,
           retard_livraison, montant_total, min(batch_no) AS since, max(batch_no) AS until
    FROM sales_after_batch WHERE batch_no IN (0, 3) GROUP BY ALL
)
SELECT order_id, order_item_id,
       CASE WHEN count(*) OVER line = 2 THEN 'updated' WHEN since = 3 THEN 'inserted'
            WHEN until = 0 THEN 'deleted' ELSE 'unchanged' END AS action,
       date_key, customer_id, statut, delai_livraison, retard_livraison, montant_total
FROM versions
WINDOW line AS (PARTITION BY order_id, order_item_id)
QUALIFY until = max(until) OVER line
