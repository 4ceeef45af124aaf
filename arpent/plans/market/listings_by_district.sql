-- Adverts and their median price per m² by the last two digits of their place.
SELECT try_cast(regexp_extract(localisation, '\d\d$') AS INT) AS arrondissement,
       count(*) AS nombre_annonces, median(prix_m2::DOUBLE) AS prix_m2_median
FROM published_listings GROUP BY arrondissement
