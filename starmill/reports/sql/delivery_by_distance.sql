-- uses: sales, geography_members
WITH measured AS (
    SELECT sales.*, sin(radians(v.lat)) * sin(radians(c.lat))
           + cos(radians(v.lat)) * cos(radians(c.lat)) * cos(radians(v.lng - c.lng)) AS cosine
    FROM sales
    LEFT JOIN geography_members v ON v.code_postal = code_postal_vendeur
    LEFT JOIN geography_members c ON c.code_postal = code_postal_client
), bands AS (
    SELECT (floor(6371 * acos(if(abs(cosine) > 1, sign(cosine), cosine)) / 250) * 250)::INTEGER
               AS bande_km,
           count(*) AS nb_lignes, sum(frais_port) AS freight, count(delai_livraison) AS nb_livrees,
           sum(delai_livraison) AS days, count(*) FILTER (retard_livraison > 0) AS late
    FROM measured GROUP BY ALL
)
SELECT bande_km, nb_lignes, @ratio(freight, nb_lignes) AS frais_port_moyen, nb_livrees,
       @ratio_to_tenths(days, nb_livrees) AS delai_moyen_jours,
       @ratio(100 * late, nb_livrees) AS taux_retard_pct
FROM bands
