-- uses: sales, customer_history
SELECT order_id, order_item_id, s.customer_id, v.version_no, v.ville, v.etat,
       today.etat AS etat_actuel, montant_total
FROM sales s
LEFT JOIN customer_history v ON v.customer_id = s.customer_id
    AND coalesce(v.valid_from, '-infinity') <= purchased_at
    AND coalesce(v.valid_to, 'infinity') > purchased_at
LEFT JOIN customer_history today ON today.customer_id = s.customer_id AND today.is_current
