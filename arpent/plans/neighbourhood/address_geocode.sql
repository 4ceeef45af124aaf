-- The answer to each address request.
WITH requests AS (
    SELECT DISTINCT request_id, user_id, adresse, candidates, candidates[1] AS best
    FROM app_requests WHERE kind = 'geocode'
), judged AS (
    SELECT *, CASE
        WHEN coalesce(length(adresse), 0) NOT BETWEEN 3 AND 200 THEN 'Requête invalide'
        WHEN candidates IS NULL THEN 'Service indisponible'
        WHEN best IS NULL THEN 'Adresse introuvable'
        WHEN best.type = 'housenumber' AND best.city = 'Paris'
             AND best.postcode IN (SELECT range::VARCHAR FROM range(75001, 75021)) THEN 'ok'
        WHEN best.city = 'Paris' THEN 'Adresse exacte introuvable'
        ELSE 'Adresse non valide' END AS statut
    FROM requests
)
SELECT request_id, trim(regexp_replace(adresse, '[\s\v\x{85}\pZ]+', ' ', 'g')) AS adresse_saisie,
       statut, found.label AS adresse_normalisee, right(found.postcode, 2)::INT AS arrondissement,
       found.lat AS latitude, found.lon AS longitude,
       CASE WHEN statut = 'ok'
            THEN coalesce(found.score, 0)::VARCHAR::DECIMAL(18, 4)::DOUBLE END AS score,
       coalesce(found.label IS NOT NULL AND found.lat IS NOT NULL AND found.lon IS NOT NULL
                AND user_id IN (SELECT id FROM accounts WHERE is_active), false) AS saved
FROM (SELECT *, CASE WHEN statut = 'ok' THEN best END AS found FROM judged)
