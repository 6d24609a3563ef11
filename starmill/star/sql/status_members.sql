SELECT DISTINCT @folded(order_status) AS statut, (statut = 'delivered')::INTEGER AS est_livree
FROM stg_orders WHERE NOT @blank(order_status)
