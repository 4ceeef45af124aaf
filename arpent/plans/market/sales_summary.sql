-- Headline figures of the recent sales in the city centre.
SELECT count(*) AS nombre_ventes, median(prix_m2::DOUBLE) AS prix_m2_median,
       avg(valeur_fonciere) AS prix_moyen_vente, avg(surface_reelle_bati) AS surface_moyenne
FROM flat_sales
WHERE annee_vente BETWEEN 2022 AND 2025
  AND latitude BETWEEN 48.83 AND 48.88 AND longitude BETWEEN 2.29 AND 2.38
