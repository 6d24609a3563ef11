-- uses: sales
SELECT segment_livraison, nb, @ratio(points, nb) AS note_moyenne
FROM (
    SELECT segment_livraison, count(note_avis) AS nb, sum(note_avis) AS points
    FROM sales ASOF JOIN (
        VALUES (-2147483648, 'A l heure'), (1, 'Retard 1-7j'), (8, 'Retard > 7j')
    ) AS segments(from_days, segment_livraison) ON retard_livraison >= from_days
    GROUP BY ALL
)
WHERE nb > 0
