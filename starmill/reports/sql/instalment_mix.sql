WITH plans AS (
    SELECT coalesce(@folded(payment_type), 'non renseigne') AS mode_paiement,
           CASE WHEN payment_installments > 0 THEN payment_installments END AS nb_echeances,
           count(*) AS nb_paiements, sum(payment_value)::DECIMAL(18, 2) AS montant
    FROM stg_order_payments
    WHERE payment_value IS NOT NULL
    GROUP BY ALL
), with_totals AS (
    SELECT *, sum(montant) OVER (PARTITION BY mode_paiement) AS whole FROM plans
)
SELECT * EXCLUDE (whole), @ratio(montant, nb_paiements) AS montant_moyen,
       @ratio(100 * montant, whole) AS part_pct
FROM with_totals
