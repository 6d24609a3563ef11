-- uses: revenue_by_month
WITH kept AS (FROM revenue_by_month QUALIFY 100 * nb_commandes >= max(nb_commandes) OVER ())
SELECT m.annee, m.mois, m.nb_commandes, m.ca,
       @growth(m.ca, p.ca) AS croissance_pct,
       @growth(m.nb_commandes, p.nb_commandes) AS croissance_commandes_pct,
       @growth(m.ca, y.ca) AS croissance_annuelle_pct
FROM kept m
ASOF LEFT JOIN kept p ON m.annee * 12 + m.mois > p.annee * 12 + p.mois
LEFT JOIN kept y ON y.annee = m.annee - 1 AND y.mois = m.mois
