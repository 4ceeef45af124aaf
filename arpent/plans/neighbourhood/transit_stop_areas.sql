-- The located stops in each nearby-stop answer.
WITH entries AS (
    SELECT file_id, generate_subscripts(nearby, 1)::INT AS position, unnest(nearby) AS entry
    FROM (SELECT file_id, json_extract(document, '$.places_nearby[*]') AS nearby
          FROM {{valid_documents}} WHERE dataset = 'stop_areas')
), stops AS (
    SELECT *,
           list_sort(list_distinct([
               nullif(name, '') FOR name IN (entry ->> '$.stop_area.commercial_modes[*].name')
           ])) AS modes,
           list_sort(list_distinct([
               coalesce(nullif(line ->> 'code', ''), nullif(line ->> 'name', ''))
               FOR line IN json_extract(entry, '$.stop_area.lines[*]')
           ])) AS lignes,
           try_cast(entry ->> '$.stop_area.coord.lat' AS DOUBLE) AS latitude,
           try_cast(entry ->> '$.stop_area.coord.lon' AS DOUBLE) AS longitude
    FROM entries
)
SELECT file_id, position,
       coalesce(nullif(entry ->> '$.stop_area.id', ''), nullif(entry ->> 'id', '')) AS place_id,
       coalesce(nullif(entry ->> '$.stop_area.name', ''), nullif(entry ->> 'name', ''),
                'Arrêt sans nom') AS nom,
       if(len(modes) = 0, 'Transport', array_to_string(modes, ', ')) AS sous_categorie,
       modes, lignes, latitude, longitude,
       coalesce(try_cast(regexp_extract(entry ->> 'distance', '^ *[+-]?\d+ *$') AS INT), 0)
           AS distance_metres
FROM stops WHERE isfinite(latitude) AND isfinite(longitude)
