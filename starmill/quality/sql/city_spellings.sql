-- uses: customer_members, seller_members
WITH spelled AS (
    SELECT etat, ville, count(*) AS n
    FROM (FROM customer_members UNION ALL BY NAME FROM seller_members)
    WHERE ville IS NOT NULL GROUP BY ALL
)
SELECT etat, @folded(ville) AS ville_pliee, count(*) AS n_spellings, sum(n)::BIGINT AS n_members,
       first(ville ORDER BY n DESC, ville) AS ville_usuelle, max(n) AS n_usual
FROM spelled GROUP BY etat, ville_pliee HAVING n_spellings >= 2
