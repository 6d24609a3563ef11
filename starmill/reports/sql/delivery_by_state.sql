-- uses: sales
SELECT etat, @ratio_to_tenths(days, n) AS delai_moyen_jours,
       @ratio(100 * late, n) AS taux_retard_pct
FROM (
    SELECT etat_client AS etat, count(*) AS n, sum(delai_livraison) AS days,
           count(*) FILTER (retard_livraison > 0) AS late
    FROM sales WHERE delai_livraison IS NOT NULL GROUP BY ALL
)
