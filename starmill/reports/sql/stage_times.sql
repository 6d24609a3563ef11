-- uses: usable_orders
WITH durations AS (
    SELECT year(purchased_at)::INTEGER AS annee, month(purchased_at)::INTEGER AS mois,
           date_diff('second', purchased_at, approved_at) AS approval,
           date_diff('second', approved_at, shipped_at) AS handling,
           date_diff('second', shipped_at, delivered_at) AS transit,
           date_diff('second', purchased_at, delivered_at) AS total
    FROM usable_orders WHERE year(purchased_at) BETWEEN 2016 AND 2019
), sorted AS (
    SELECT annee, mois, stage, count(*) FILTER (s >= 0) AS n, count(*) FILTER (s < 0) AS n_negative,
           list(s ORDER BY s) FILTER (s >= 0) AS ascending
    FROM durations UNPIVOT (s FOR stage IN (approval, handling, transit, total)) GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(n + 1) // 2] AS median_s,
       ascending[(9 * n + 9) // 10] AS p90_s
FROM sorted
