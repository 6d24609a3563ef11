-- uses: sales
WITH spans AS (
    SELECT order_id, full_date AS opened, coalesce(delivered_at::DATE, '2020-01-01') AS closed,
           estimated_at::DATE AS promised, sum(montant_total) AS ca
    FROM sales
    WHERE delivered_at IS NOT NULL OR statut NOT IN ('delivered', 'canceled', 'out_of_stock')
    GROUP BY ALL
)
SELECT full_date, count(order_id) AS nb_ouvertes,
       count(*) FILTER (promised < full_date) AS nb_en_retard,
       coalesce(sum(ca), 0)::DECIMAL(18, 2) AS ca_ouvert
FROM calendar_days LEFT JOIN spans ON opened <= full_date AND full_date < closed GROUP BY full_date
