-- uses: sales
SELECT source, first_day, last_day, etat_client AS etat, count(*) AS nb_lignes,
       count(DISTINCT order_id) AS nb_commandes,
       count(*) FILTER (retard_livraison > 0) AS nb_retards,
       sum(montant_total)::DECIMAL(18, 2) AS ca
FROM sales
JOIN (VALUES (DATE '2017-11-24', DATE '2017-11-24'), (DATE '2017-11-01', DATE '2017-11-30'),
             (DATE '2017-12-18', DATE '2018-01-07'), (DATE '2016-11-01', DATE '2016-11-30'))
    AS periods(first_day, last_day) ON full_date BETWEEN first_day AND last_day,
    (VALUES ('fact_sales'), ('sales_wide')) AS sources(source)
GROUP BY ALL
