SELECT order_id, @folded(payment_type) AS type_paiement,
       sum(payment_value)::DECIMAL(18, 2) AS montant
FROM stg_order_payments WHERE NOT @blank(order_id) GROUP BY ALL
