-- The everyday shops per record of the best available census.
WITH counts AS (
    SELECT arrondissement, nom_arrondissement, source_donnees, unnest(json_transform(record, '{
               "hypermarche": "BIGINT", "supermarche": "BIGINT", "superette": "BIGINT",
               "epicerie": "BIGINT", "boulangerie": "BIGINT", "boucherie_charcuterie": "BIGINT",
               "poissonnerie": "BIGINT", "fleuriste": "BIGINT", "magasin_d_optique": "BIGINT",
               "station_service": "BIGINT"}'))
    FROM {{census_records}}
)
SELECT arrondissement, nom_arrondissement, source_donnees,
       coalesce(COLUMNS(* EXCLUDE (arrondissement, nom_arrondissement, source_donnees)), 0)
FROM counts
