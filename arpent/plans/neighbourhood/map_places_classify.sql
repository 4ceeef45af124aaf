-- The first usable version of each shop, school and health service on the map.
WITH versions AS (
    SELECT row_id, 'osm:' || type || ':' || id AS place_id,
           coalesce(nullif(tags['name'], ''), nullif(tags['brand'], ''),
                    nullif(tags['operator'], '')) AS nom,
           CASE WHEN tags['shop'] NOT IN ('', 'vacant') THEN 'commerce'
                WHEN tags['amenity'] IN ('school', 'college', 'university', 'kindergarten',
                                         'childcare') THEN 'education'
                WHEN tags['amenity'] IN ('doctors', 'dentist', 'pharmacy', 'clinic', 'hospital')
                    THEN 'sante' END AS categorie,
           CASE categorie
               WHEN 'commerce' THEN tags['shop']
               WHEN 'education' THEN coalesce(nullif(tags['school:FR'], ''), tags['amenity'])
               ELSE tags['amenity'] END AS sous_categorie,
           if(center IS NULL, lat, center.lat) AS latitude,
           if(center IS NULL, lon, center.lon) AS longitude
    FROM map_elements
)
SELECT * EXCLUDE (row_id) FROM versions
WHERE nom IS NOT NULL AND categorie IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_id = min(row_id) OVER (PARTITION BY place_id)
