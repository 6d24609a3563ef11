-- uses: reconciliation
SELECT modes.*, @ratio(100 * ca, ca_total) AS part_pct
FROM reconciliation, (
    SELECT mode_paiement, count(*) AS nb_lignes, sum(montant_total)::DECIMAL(18, 2) AS ca
    FROM sales GROUP BY ALL
) AS modes
