-- The answer to each address request, with the places within 500 m counted over all pairs.
WITH areas AS (
    SELECT 'stop_areas' AS source, latitude, longitude FROM {{transit_stop_areas}}
    QUALIFY place_id IS NULL
        OR row_number() OVER (PARTITION BY place_id ORDER BY file_id, position) = 1
), stops AS (
    FROM areas
    UNION ALL SELECT 'stop_lines', latitude, longitude FROM {{transit_stops_collapse}}
              WHERE NOT EXISTS (FROM areas)
), others AS (
    SELECT categorie, latitude, longitude FROM {{map_places_classify}}
), answers AS (
    FROM {{address_geocode}}
), near AS (
    SELECT request_id, categorie
    FROM answers a, (FROM others UNION ALL SELECT 'transport', latitude, longitude FROM stops) p
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
      AND abs(p.latitude) <= 90 AND abs(p.longitude) <= 180
      AND 2 * 6371000 * asin(sqrt(least(1,
              sin(radians(p.latitude - a.latitude) / 2) ^ 2
              + cos(radians(a.latitude)) * cos(radians(p.latitude))
                * sin(radians(p.longitude - a.longitude) / 2) ^ 2))) <= 500
), surroundings AS (
    SELECT request_id, (SELECT min(source) FROM stops) AS transport_source,
           count(*) FILTER (categorie = 'transport') AS transports,
           count(*) FILTER (categorie = 'commerce') AS commerces,
           count(*) FILTER (categorie = 'education') AS education,
           count(*) FILTER (categorie = 'sante') AS sante,
           if(EXISTS (FROM stops), [], ['transports'])
               || if(EXISTS (FROM others), [], ['equipements']) AS erreurs
    FROM answers LEFT JOIN near USING (request_id) WHERE statut = 'ok' GROUP BY request_id
)
SELECT request_id, statut, adresse_normalisee, saved, surroundings.* EXCLUDE (request_id)
FROM answers LEFT JOIN surroundings USING (request_id)
