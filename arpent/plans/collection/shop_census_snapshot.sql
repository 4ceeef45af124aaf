-- Verdict on each fetched shop census, and which one is published.
WITH listed AS (
    SELECT *, if(json_type(document, '$.data') = 'OBJECT',
                 json_extract(document, '$.data.results'),
                 json_extract(document, '$.results')) AS results
    FROM {{valid_documents}} WHERE dataset = 'shop_census' AND origin = 'open_data'
), counted AS (
    SELECT *, coalesce(len([entry FOR entry IN json_extract(results, '$[*]')
                            IF json_type(entry) = 'OBJECT']), 0) AS nombre_resultats
    FROM listed
), judged AS (
    SELECT *, CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
                        OR json_type(results) <> 'ARRAY' THEN 'invalide'
                   WHEN nombre_resultats = 0 THEN 'vide' ELSE 'ok' END AS statut
    FROM counted
)
SELECT file_id, statut, nombre_resultats,
       statut = 'ok'
           AND row_number() OVER (PARTITION BY statut ORDER BY fetched_at DESC, file_id DESC) = 1
           AS published
FROM judged
