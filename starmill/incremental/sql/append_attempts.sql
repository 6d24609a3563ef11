-- uses: sales
WITH parts AS (
    SELECT count(*) FILTER (annee < 2018) AS n_early, count(*) AS n_all,
           (sum(montant_total) FILTER (annee < 2018))::DECIMAL(18, 2) AS ca_early,
           sum(montant_total)::DECIMAL(18, 2) AS ca_all
    FROM sales
)
SELECT 1 AS attempt, n_early AS n_offered, 0::BIGINT AS n_conflicts, true AS accepted,
       n_early AS lignes_fait, ca_early AS ca_total
FROM parts
UNION ALL SELECT 2, n_early, n_early, n_early = 0, n_early, ca_early FROM parts
UNION ALL SELECT 3, n_all, n_early, n_early = 0, if(n_early = 0, n_all, n_early),
                 if(n_early = 0, ca_all, ca_early) FROM parts
UNION ALL SELECT 4, n_all - n_early, if(n_early = 0, n_all, 0), n_early > 0 OR n_all = 0,
                 n_all, ca_all FROM parts
