-- Ranges and choices for the sale filters.
SELECT min(annee_vente) AS annee_min, max(annee_vente) AS annee_max,
       min(valeur_fonciere)::DOUBLE AS prix_min, max(valeur_fonciere)::DOUBLE AS prix_max,
       min(prix_m2)::DOUBLE AS prix_m2_min, max(prix_m2)::DOUBLE AS prix_m2_max,
       min(surface_reelle_bati)::DOUBLE AS surface_min,
       max(surface_reelle_bati)::DOUBLE AS surface_max,
       coalesce(list_sort(list(DISTINCT arrondissement)), []) AS arrondissements,
       coalesce(list_sort(list(DISTINCT nombre_pieces_principales)), []) AS pieces
FROM flat_sales
