SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day::DATE AS full_date,
       year(day)::INTEGER AS annee, quarter(day)::INTEGER AS trimestre,
       month(day)::INTEGER AS mois, monthname(day) AS nom_mois, dayofmonth(day)::INTEGER AS jour,
       (dayofweek(day) + 1)::INTEGER AS jour_semaine, dayname(day) AS nom_jour,
       week(day)::INTEGER AS semaine_annee, (isodow(day) > 5)::INTEGER AS est_weekend
FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) AS days(day)
