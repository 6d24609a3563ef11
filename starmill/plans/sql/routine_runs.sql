-- The fact after each run, computed from scratch for the changes that the run has seen.
-- uses: orders_after_batch, sellable_items, customer_members, customer_changes, calendar_days
WITH runs(batch_no, cutoff) AS (
    VALUES (0, DATE '2017-07-01'), (1, DATE '2018-01-01'), (2, DATE '2018-07-01'),
           (3, DATE 'infinity')
), accounts AS (
    SELECT DISTINCT ON (batch_no, customer_id) batch_no, customer_id, etat
    FROM (FROM customer_members UNION ALL BY NAME FROM customer_changes WHERE op <> 'D')
    LEFT JOIN (SELECT DISTINCT change_id, captured_at FROM cdc_customers) USING (change_id)
    JOIN runs ON change_id IS NULL OR (batch_no > 0 AND captured_at < cutoff)
    ORDER BY batch_no, customer_id, changed_at DESC NULLS LAST, change_id DESC
)
SELECT batch_no AS run_no, annee, mois, etat, count(*) AS nb_lignes,
       count(DISTINCT order_id) AS nb_commandes,
       count(*) FILTER (@folded(order_status) = 'delivered') AS nb_livrees,
       sum(montant_total)::DECIMAL(18, 2) AS ca
FROM orders_after_batch
JOIN runs USING (batch_no)
JOIN accounts USING (batch_no, customer_id)
JOIN sellable_items USING (order_id)
JOIN calendar_days ON full_date = (@time(order_purchase_timestamp))::DATE
WHERE NOT @blank(order_status) AND (change_id IS NOT NULL OR full_date < cutoff)
GROUP BY ALL
