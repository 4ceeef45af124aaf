-- The records of the best available census that name a district.
WITH latest AS (
    SELECT origin, [entry FOR entry IN
               CASE WHEN json_type(document, '$.data.results') = 'ARRAY'
                        THEN json_extract(document, '$.data.results[*]')
                    WHEN json_type(document, '$.results') = 'ARRAY'
                        THEN json_extract(document, '$.results[*]')
                    ELSE json_extract(document, '$[*]') END
               IF json_type(entry) = 'OBJECT'] AS records,
           list_position(['open_data', 'cache_local', 'snapshot_local'], origin) AS preference
    FROM {{valid_documents}} WHERE dataset = 'shop_census'
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY fetched_at DESC, file_id DESC) = 1
), chosen AS (
    SELECT origin, unnest(records) AS record
    FROM (FROM latest WHERE len(records) > 0 AND preference > 0 ORDER BY preference LIMIT 1)
)
SELECT try_cast(record ->> 'departement_commune' AS INT) - 75100 AS arrondissement,
       coalesce(nullif(if(json_type(record, 'libelle_de_commune') = 'ARRAY',
                          record ->> '$.libelle_de_commune[0]', record ->> 'libelle_de_commune'),
                       ''),
                'Paris ' || arrondissement || if(arrondissement = 1, 'er', 'e')
                    || ' Arrondissement') AS nom_arrondissement,
       origin AS source_donnees, record
FROM chosen WHERE arrondissement IS NOT NULL
