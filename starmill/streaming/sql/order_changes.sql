SELECT DISTINCT *, @folded(order_status) AS statut FROM cdc_orders
