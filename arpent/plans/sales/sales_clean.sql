-- The distinct, typed and plausible sales of Paris flats.
WITH numbers AS (
    SELECT CASE WHEN COLUMNS('^(id_mutation|nom_commune|adresse_nom_voie)$')
                     NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN')
                THEN COLUMNS('^(id_mutation|nom_commune|adresse_nom_voie)$') END,
           try_cast(regexp_extract(
               COLUMNS('^(valeur_|surface_|nombre_|code_postal|longitude|latitude)'),
               '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE),
           try_cast(regexp_extract(date_mutation, '^\d{4}-\d\d-\d\d$') AS DATE) AS sold_on,
           type_local
    FROM sale_records
    WHERE code_departement = '75' AND nature_mutation = 'Vente' AND type_local = 'Appartement'
), derived AS (
    SELECT *, valeur_fonciere / surface_reelle_bati AS prix_m2,
           try_cast(trunc(code_postal) AS BIGINT)::VARCHAR AS postal_text
    FROM numbers
)
SELECT DISTINCT id_mutation, sold_on AS date_mutation, year(sold_on)::INT AS annee_vente,
       month(sold_on)::INT AS mois_vente, valeur_fonciere, prix_m2, surface_reelle_bati,
       try_cast(trunc(nombre_pieces_principales) AS INT) AS nombre_pieces_principales, type_local,
       postal_text AS code_postal, right(postal_text, 2)::INT AS arrondissement, nom_commune,
       adresse_nom_voie, longitude, latitude
FROM derived
WHERE valeur_fonciere BETWEEN 50000 AND 5000000 AND surface_reelle_bati BETWEEN 9 AND 300
  AND prix_m2 BETWEEN 3000 AND 25000 AND nombre_pieces_principales > 0
  AND isfinite(nombre_pieces_principales) AND isfinite(longitude) AND isfinite(latitude)
  AND postal_text LIKE '75%'
