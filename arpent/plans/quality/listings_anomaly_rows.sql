-- Each published advert with each rule that it breaks.
WITH adverts AS (
    SELECT *, surface::DOUBLE / nullif(nb_pieces, 0) AS per_room FROM published_listings
), suspect AS (
    SELECT *, 'prix_aberrant' AS rule FROM adverts WHERE prix NOT BETWEEN 50000 AND 10000000
    UNION ALL
    SELECT *, 'surface_aberrante' FROM adverts WHERE surface NOT BETWEEN 9 AND 500
    UNION ALL
    SELECT *, 'prix_m2_aberrant' FROM adverts WHERE prix_m2 NOT BETWEEN 2000 AND 50000
    UNION ALL
    SELECT *, 'pieces_incoherentes' FROM adverts
    WHERE nb_pieces <= 0 OR per_room NOT BETWEEN 8 AND 80
    UNION ALL
    SELECT *, 'localisation_invalide' FROM adverts WHERE length(localisation) < 3
)
SELECT id, rule AS type_anomalie, source, prix::DOUBLE AS prix, surface::DOUBLE AS surface,
       prix_m2::DOUBLE AS prix_m2, nb_pieces, localisation, per_room AS surface_par_piece
FROM suspect
