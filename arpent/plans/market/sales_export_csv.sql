-- The recent mid-market sales, as exported.
SELECT * EXCLUDE (id) REPLACE (
    valeur_fonciere::DOUBLE AS valeur_fonciere, prix_m2::DOUBLE AS prix_m2,
    surface_reelle_bati::DOUBLE AS surface_reelle_bati, longitude::DOUBLE AS longitude,
    latitude::DOUBLE AS latitude)
FROM flat_sales
WHERE annee_vente BETWEEN 2023 AND 2025 AND valeur_fonciere BETWEEN 200000 AND 1500000
  AND surface_reelle_bati >= 20
