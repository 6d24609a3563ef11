WITH points AS (
    SELECT nullif(trim(geolocation_zip_code_prefix, ' '), '') AS code_postal,
           nullif(lower(trim(geolocation_city, ' ')), '') AS ville,
           nullif(upper(trim(geolocation_state, ' ')), '') AS etat,
           geolocation_lat AS y, geolocation_lng AS x,
           y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180 AS located
    FROM (SELECT DISTINCT * FROM stg_geolocation)
), counted AS (
    SELECT *, count(ville) OVER (PARTITION BY code_postal, ville) AS n_ville,
           count(etat) OVER (PARTITION BY code_postal, etat) AS n_etat
    FROM points WHERE code_postal IS NOT NULL
)
SELECT code_postal, count(*) AS n_rows, count(*) FILTER (located) AS n_points,
       median(y) FILTER (located) AS lat, median(x) FILTER (located) AS lng,
       first(ville ORDER BY n_ville DESC, ville) AS ville,
       first(etat ORDER BY n_etat DESC, etat) AS etat
FROM counted GROUP BY code_postal
