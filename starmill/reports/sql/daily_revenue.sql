-- uses: sales
WITH days AS (
    SELECT full_date, d.est_weekend, count(DISTINCT order_id) AS nb_commandes,
           coalesce(sum(montant_total), 0)::DECIMAL(18, 2) AS ca
    FROM calendar_days d LEFT JOIN sales USING (full_date) GROUP BY ALL
), looked_back AS (
    SELECT d.*, (sum(p.ca) FILTER (p.full_date > d.full_date - 7))::DECIMAL(18, 2) AS ca_7j,
           sum(p.nb_commandes) FILTER (p.full_date < d.full_date AND d.full_date > '2016-01-28')
               AS earlier
    FROM days d JOIN days p ON p.full_date BETWEEN d.full_date - 28 AND d.full_date GROUP BY ALL
)
SELECT * EXCLUDE (earlier), @ratio(28 * nb_commandes, earlier) AS ratio_28j FROM looked_back
