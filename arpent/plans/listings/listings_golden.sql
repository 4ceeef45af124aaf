-- The master adverts that are in Paris and, with their free text, complete.
SELECT * FROM (
    SELECT id, source, type, coalesce(m.prix, found.prix) AS prix,
           coalesce(m.surface, found.surface) AS surface,
           coalesce(m.prix_m2, found.prix_m2) AS prix_m2,
           coalesce(m.nb_pieces, found.nb_pieces) AS nb_pieces, code_paris AS localisation
    FROM {{listings_master}} m
    JOIN {{listing_details_extract}} found USING (id)
    JOIN {{listing_place_resolve}} place USING (id)
)
WHERE COLUMNS(* EXCLUDE (type)) IS NOT NULL
