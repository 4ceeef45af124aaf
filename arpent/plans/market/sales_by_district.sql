-- Headline figures of the sales of each district.
SELECT arrondissement, count(*) AS nombre_ventes, median(prix_m2::DOUBLE) AS prix_m2_median,
       avg(valeur_fonciere) AS prix_moyen_vente, avg(surface_reelle_bati) AS surface_moyenne
FROM flat_sales GROUP BY arrondissement
