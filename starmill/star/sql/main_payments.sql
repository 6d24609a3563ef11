-- uses: payments_by_type
SELECT DISTINCT ON (order_id) * FROM payments_by_type
ORDER BY order_id, montant DESC NULLS LAST, type_paiement NULLS LAST
