-- Every place within 500 m of every stored address, by the haversine formula on all pairs.
WITH pairs AS (
    SELECT a.id AS address_id, categorie, place_id, nom,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(p.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(p.latitude))
                 * sin(radians(p.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM address_history a, {{place_catalogue}} p
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
)
SELECT address_id, categorie, place_id, nom, round(metres)::INT AS distance_metres,
       row_number() OVER (PARTITION BY address_id, categorie ORDER BY round(metres), place_id)::INT
           AS position
FROM pairs WHERE metres <= 500
