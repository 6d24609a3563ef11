-- uses: sales
SELECT etat_vendeur, etat_client, n, days[(50 * n + 99) // 100] AS p50,
       days[(90 * n + 99) // 100] AS p90, days[(99 * n + 99) // 100] AS p99
FROM (
    SELECT etat_vendeur, etat_client, count(*) AS n,
           list(delai_livraison ORDER BY delai_livraison) AS days
    FROM sales WHERE delai_livraison IS NOT NULL GROUP BY ALL
)
