-- One row per transit stop, with its modes and lines.
WITH entries AS (
    SELECT file_id, generate_subscripts(results, 1) AS position, unnest(results) AS entry
    FROM (SELECT file_id, json_extract(document, '$.results[*]') AS results
          FROM {{valid_documents}} WHERE dataset = 'stop_lines')
), records AS (
    SELECT file_id, position, nullif(entry ->> 'stop_id', '') AS stop_id,
           coalesce(nullif(entry ->> 'stop_name', ''), 'Arrêt sans nom') AS name,
           nullif(entry ->> 'mode', '') AS mode, nullif(entry ->> 'shortname', '') AS line,
           coalesce(try_cast(entry ->> '$.pointgeo.lat' AS DOUBLE),
                    try_cast(entry ->> 'stop_lat' AS DOUBLE)) AS lat,
           coalesce(try_cast(entry ->> '$.pointgeo.lon' AS DOUBLE),
                    try_cast(entry ->> 'stop_lon' AS DOUBLE)) AS lon
    FROM entries
), stops AS (
    SELECT coalesce(stop_id, printf('%s:%.6f:%.6f', name, lat, lon)) AS place_id,
           first(name ORDER BY file_id, position) AS nom,
           list_sort(list_distinct(list(mode))) AS modes,
           list_sort(list_distinct(list(line))) AS lignes,
           first(lat ORDER BY file_id, position) AS latitude,
           first(lon ORDER BY file_id, position) AS longitude
    FROM records WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY place_id
)
SELECT place_id, nom,
       if(len(modes) = 0, 'Transport', array_to_string(modes, ', ')) AS sous_categorie,
       modes, lignes, latitude, longitude
FROM stops
