-- Per yearly file, the records by the first reason for which cleaning drops them.
WITH numbers AS (
    SELECT file_year,
           code_departement = '75' AND nature_mutation = 'Vente' AND type_local = 'Appartement'
               AS in_scope,
           try_cast(regexp_extract(
               COLUMNS('^(valeur_|surface_|nombre_|code_postal|longitude|latitude)'),
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE),
           try_cast(regexp_extract(date_mutation, '^\d{4}-\d\d-\d\d$') AS DATE) AS sold_on
    FROM sale_records
), steps AS (
    SELECT file_year, sold_on, in_scope IS TRUE AS is_flat,
           (is_flat AND isfinite(valeur_fonciere) AND isfinite(surface_reelle_bati)
            AND isfinite(nombre_pieces_principales) AND nombre_pieces_principales > 0) IS TRUE
               AS is_readable,
           (is_readable AND isfinite(longitude) AND isfinite(latitude)) IS TRUE AS is_located,
           (is_located AND try_cast(trunc(code_postal) AS BIGINT)::VARCHAR LIKE '75%') IS TRUE
               AS in_paris,
           in_paris AND valeur_fonciere BETWEEN 50000 AND 5000000
               AND surface_reelle_bati BETWEEN 9 AND 300
               AND valeur_fonciere / surface_reelle_bati BETWEEN 3000 AND 25000 AS is_kept
    FROM numbers
)
SELECT file_year, count(*) AS records,
       count(*) FILTER (NOT is_flat) AS out_of_scope,
       count(*) FILTER (is_flat AND NOT is_readable) AS unreadable,
       count(*) FILTER (is_readable AND NOT is_located) AS unlocated,
       count(*) FILTER (is_located AND NOT in_paris) AS outside_paris,
       count(*) FILTER (in_paris AND NOT is_kept) AS implausible,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND sold_on IS NULL) AS kept_undated
FROM steps
GROUP BY file_year
