-- Each line's share of each payment type of its order, as its weight and the order's.
-- uses: sales
WITH weighted AS (
    SELECT order_id, order_item_id,
           if(max(montant_total) OVER (PARTITION BY order_id) > 0, greatest(montant_total, 0), 1)
               AS weight
    FROM sales
)
SELECT order_id, order_item_id, type_paiement, montant AS total_paye,
       weight, sum(weight) OVER (PARTITION BY order_id, type_paiement) AS order_weight
FROM weighted JOIN payments_by_type USING (order_id) WHERE montant IS NOT NULL
