-- Map places and transit stops together.
SELECT * FROM {{map_places_classify}}
UNION ALL BY NAME
SELECT *, 'transport' AS categorie FROM {{transit_stops_collapse}}
