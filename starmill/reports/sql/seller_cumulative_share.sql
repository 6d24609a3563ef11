-- uses: reconciliation
WITH ranked AS (
    SELECT seller_id, sum(montant_total)::DECIMAL(18, 2) AS ca,
           rank() OVER (ORDER BY ca DESC) AS rang,
           (sum(ca) OVER (ORDER BY ca DESC, seller_id))::DECIMAL(18, 2) AS ca_cumule
    FROM sales GROUP BY seller_id
)
SELECT ranked.*, @ratio(100 * ca, ca_total) AS part_pct,
       @ratio(100 * ca_cumule, ca_total) AS part_cumulee_pct
FROM ranked, reconciliation
