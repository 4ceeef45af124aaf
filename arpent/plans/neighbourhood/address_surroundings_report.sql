-- Totals and the five nearest places of each category around each accepted address request.
WITH accepted AS (
    SELECT * FROM {{address_geocode}} WHERE statut = 'ok'
), pairs AS (
    SELECT request_id, p.*,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(p.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(p.latitude))
                 * sin(radians(p.longitude - a.longitude) / 2) ^ 2))) AS metres
    FROM accepted a, {{place_catalogue}} p
    WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
), near AS (
    SELECT request_id, categorie, count(*) AS n,
           list({nom: nom, type: sous_categorie, modes: modes, lignes: lignes,
                 distance_metres: round(metres)::INT} ORDER BY round(metres), place_id)[:5] AS five
    FROM pairs WHERE metres <= 500 GROUP BY request_id, categorie
)
SELECT request_id, adresse_normalisee,
       max(if(categorie = 'transport', n, 0)) AS transports,
       max(if(categorie = 'commerce', n, 0)) AS commerces,
       max(if(categorie = 'education', n, 0)) AS education,
       max(if(categorie = 'sante', n, 0)) AS sante,
       coalesce(first(five) FILTER (categorie = 'transport'), []) AS transports_les_plus_proches,
       coalesce(first(five) FILTER (categorie = 'commerce'), []) AS commerces_les_plus_proches,
       coalesce(first(five) FILTER (categorie = 'education'), []) AS ecoles_les_plus_proches,
       coalesce(first(five) FILTER (categorie = 'sante'), []) AS sante_les_plus_proches
FROM accepted LEFT JOIN near USING (request_id) GROUP BY request_id, adresse_normalisee
