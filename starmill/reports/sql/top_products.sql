-- uses: sales
WITH ranked AS (
    SELECT annee, categorie_en, product_id, count(*) AS articles_vendus,
           sum(montant_total)::DECIMAL(18, 2) AS ca,
           rank() OVER (PARTITION BY annee, categorie_en ORDER BY ca DESC) AS rang,
           sum(ca) OVER (PARTITION BY annee, categorie_en) AS whole
    FROM sales GROUP BY annee, categorie_en, product_id
)
SELECT * EXCLUDE (whole), @ratio(100 * ca, whole) AS part_pct FROM ranked
QUALIFY row_number() OVER (PARTITION BY annee, categorie_en ORDER BY rang, product_id) <= 10
