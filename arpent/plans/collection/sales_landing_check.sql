-- Records and missing required columns of each yearly sale file.
WITH required AS (
    SELECT ['code_departement', 'code_postal', 'date_mutation', 'id_mutation', 'latitude',
            'longitude', 'nature_mutation', 'nombre_pieces_principales', 'surface_reelle_bati',
            'type_local', 'valeur_fonciere'] AS names
), filled AS (
    SELECT file_year, list(DISTINCT name) AS names
    FROM (UNPIVOT sale_records ON COLUMNS(* EXCLUDE (file_year)) INTO NAME name VALUE content)
    GROUP BY file_year
), years AS (
    SELECT unnest([2021, 2022, 2023, 2024, 2025]) AS annee UNION SELECT file_year FROM sale_records
), files AS (
    SELECT annee, '75-' || annee || '.csv' AS fichier,
           (SELECT count(*) FROM sale_records s WHERE s.file_year = annee) AS lignes,
           [name FOR name IN required.names IF NOT list_contains(coalesce(filled.names, []), name)]
               AS colonnes_manquantes
    FROM required, years LEFT JOIN filled ON file_year = annee
), judged AS (
    SELECT *, len(colonnes_manquantes) = 0 AS colonnes_ok,
           if(lignes > 0 AND len(colonnes_manquantes) = 0, 'ok', 'erreur') AS statut
    FROM files
)
SELECT *, if(bool_and(statut = 'ok') OVER (), 'ok', 'erreur') AS statut_global FROM judged
