-- Figures of the dated clean sales per month and district.
SELECT annee_vente, mois_vente, arrondissement, count(*) AS nombre_ventes,
       median(prix_m2) AS prix_m2_median, avg(valeur_fonciere) AS prix_moyen_vente,
       avg(surface_reelle_bati) AS surface_moyenne
FROM {{sales_clean}} WHERE date_mutation IS NOT NULL GROUP BY ALL
