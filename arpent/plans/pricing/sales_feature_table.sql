-- The located sales, scaled to 0..1, with one flag per district.
WITH located AS (
    SELECT id, arrondissement, valeur_fonciere, prix_m2, surface_reelle_bati,
           nombre_pieces_principales, annee_vente, longitude, latitude
    FROM flat_sales WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), numbers AS (
    SELECT id, arrondissement, COLUMNS(* EXCLUDE (id, arrondissement))::DOUBLE AS "\0_norm"
    FROM located
), districts AS (
    SELECT list_sort(list(DISTINCT arrondissement)) AS known FROM located
)
SELECT id,
       coalesce((COLUMNS('_norm') - min(COLUMNS('_norm')) OVER ())
                / nullif(max(COLUMNS('_norm')) OVER () - min(COLUMNS('_norm')) OVER (), 0), 0),
       [(district = arrondissement)::INT FOR district IN known] AS arrondissement_flags
FROM numbers, districts
