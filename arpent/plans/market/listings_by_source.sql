-- The sites by number of adverts, with their median price per m².
SELECT source, row_number() OVER (ORDER BY count(*) DESC, source)::INT AS position,
       count(*) AS nombre_annonces, median(prix_m2::DOUBLE) AS prix_m2_median
FROM published_listings GROUP BY source
