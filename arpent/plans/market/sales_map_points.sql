-- The 800 newest sales in the city centre.
SELECT row_number() OVER (ORDER BY date_mutation DESC, id_mutation DESC, id DESC)::INT AS position,
       date_mutation::VARCHAR AS date_mutation, arrondissement,
       valeur_fonciere::DOUBLE AS valeur_fonciere, prix_m2::DOUBLE AS prix_m2,
       surface_reelle_bati::DOUBLE AS surface_reelle_bati, nombre_pieces_principales,
       longitude::DOUBLE AS longitude, latitude::DOUBLE AS latitude
FROM flat_sales
WHERE latitude BETWEEN 48.83 AND 48.88 AND longitude BETWEEN 2.29 AND 2.38
QUALIFY position <= 800
