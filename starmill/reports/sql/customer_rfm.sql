-- uses: sales
WITH people AS (
    SELECT customer_unique_id,
           ((SELECT max(full_date) FROM sales) - max(full_date))::INTEGER AS recence_jours,
           count(DISTINCT order_id) AS nb_commandes, sum(montant_total)::DECIMAL(18, 2) AS ca
    FROM sales WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recence_jours DESC) - 1) // count(*) OVER ())::INT AS score_r,
    (1 + 5 * (rank() OVER (ORDER BY nb_commandes) - 1) // count(*) OVER ())::INT AS score_f,
    (1 + 5 * (rank() OVER (ORDER BY ca) - 1) // count(*) OVER ())::INT AS score_m
FROM people
