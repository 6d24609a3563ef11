-- uses: orders_after_batch, sellable_items, customer_members, calendar_days
SELECT batch_no, order_id, order_item_id, date_key, annee, mois, customer_id, montant_total,
       @folded(order_status) AS statut,
       ((@time(order_delivered_customer_date))::DATE - full_date)::INTEGER AS delai_livraison,
       ((@time(order_delivered_customer_date))::DATE
        - (@time(order_estimated_delivery_date))::DATE)::INTEGER AS retard_livraison
FROM orders_after_batch
JOIN sellable_items USING (order_id)
JOIN customer_members USING (customer_id)
JOIN calendar_days ON full_date = (@time(order_purchase_timestamp))::DATE
WHERE NOT @blank(order_status)
