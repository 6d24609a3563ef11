SELECT DISTINCT @folded(payment_type) AS type_paiement
FROM stg_order_payments WHERE NOT @blank(payment_type)
