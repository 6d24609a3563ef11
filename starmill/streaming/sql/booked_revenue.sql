-- uses: usable_items, customer_members
WITH booked AS (
    SELECT DISTINCT ON (order_id) * FROM cdc_orders WHERE op = 'I' AND NOT @blank(order_id)
    ORDER BY order_id, changed_at, change_id
)
SELECT changed_at::DATE AS booking_date, etat, count(DISTINCT order_id) AS nb_commandes,
       count(price + freight_value) AS nb_lignes,
       coalesce(sum(price + freight_value), 0)::DECIMAL(18, 2) AS ca
FROM booked LEFT JOIN customer_members USING (customer_id) LEFT JOIN usable_items USING (order_id)
GROUP BY ALL
