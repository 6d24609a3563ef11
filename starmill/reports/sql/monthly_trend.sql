-- uses: revenue_by_month
SELECT m.annee, m.mois, m.ca,
       (SELECT sum(ca) FROM revenue_by_month e WHERE e.annee = m.annee AND e.mois <= m.mois
       )::DECIMAL(18, 2) AS ca_cumule,
       @growth(m.ca, p.ca) AS croissance_pct
FROM revenue_by_month m
ASOF LEFT JOIN revenue_by_month p ON m.annee * 12 + m.mois > p.annee * 12 + p.mois
