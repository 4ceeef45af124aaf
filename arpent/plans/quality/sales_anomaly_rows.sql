-- Each stored sale with each rule that it breaks.
WITH sales AS (
    SELECT *, surface_reelle_bati::DOUBLE / nullif(nombre_pieces_principales, 0) AS per_room
    FROM flat_sales
), suspect AS (
    SELECT *, 'prix_m2_aberrant' AS rule FROM sales WHERE prix_m2 NOT BETWEEN 2000 AND 40000
    UNION ALL
    SELECT *, 'surface_aberrante' FROM sales WHERE surface_reelle_bati NOT BETWEEN 9 AND 300
    UNION ALL
    SELECT *, 'prix_total_aberrant' FROM sales WHERE valeur_fonciere NOT BETWEEN 50000 AND 5000000
    UNION ALL
    SELECT *, 'Nombre de pièces incohérent' FROM sales
    WHERE nombre_pieces_principales <= 0 OR per_room NOT BETWEEN 8 AND 80
    UNION ALL
    SELECT *, 'coordonnees_manquantes' FROM sales WHERE latitude IS NULL OR longitude IS NULL
    UNION ALL
    SELECT *, 'coordonnees_hors_paris' FROM sales
    WHERE latitude NOT BETWEEN 48.80 AND 48.90 OR longitude NOT BETWEEN 2.20 AND 2.45
)
SELECT id, rule AS type_anomalie, id_mutation, valeur_fonciere::DOUBLE AS valeur_fonciere,
       prix_m2::DOUBLE AS prix_m2, surface_reelle_bati::DOUBLE AS surface_reelle_bati,
       per_room AS surface_par_piece, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude
FROM suspect
