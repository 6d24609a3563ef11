-- uses: sales
SELECT categorie_en, articles_vendus, ca, @ratio(prices, articles_vendus) AS panier_moyen_article
FROM (
    SELECT categorie_en, count(*) AS articles_vendus, sum(montant_total)::DECIMAL(18, 2) AS ca,
           sum(prix_unitaire) AS prices
    FROM sales GROUP BY ALL
)
QUALIFY row_number() OVER (ORDER BY ca DESC, categorie_en) <= 10
