-- uses: sales
WITH dated AS (
    SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_unique_id))::DATE
                  AS cohorte
    FROM sales WHERE customer_unique_id IS NOT NULL
), cells AS (
    SELECT cohorte, date_diff('month', cohorte, full_date)::INTEGER AS mois_ecoules,
           count(DISTINCT customer_unique_id) AS n, sum(montant_total)::DECIMAL(18, 2) AS ca
    FROM dated GROUP BY ALL
)
SELECT cohorte, c.mois_ecoules, c.n AS nb_personnes, z.n AS taille_cohorte,
       @ratio(100 * c.n, z.n) AS retention_pct, c.ca
FROM cells c JOIN cells z USING (cohorte) WHERE z.mois_ecoules = 0
