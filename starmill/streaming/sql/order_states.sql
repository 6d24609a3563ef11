-- uses: order_changes
SELECT order_id, if(op = 'D', NULL, statut) AS statut, op = 'D' AS deleted, change_id, changed_at,
       min(changed_at) OVER same_order AS first_changed_at, count(*) OVER same_order AS n_changes
FROM order_changes WHERE NOT @blank(order_id)
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (same_order ORDER BY changed_at DESC, change_id DESC) = 1
