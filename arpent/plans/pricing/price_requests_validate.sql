-- Each price request with the fields that are missing or out of range.
SELECT request_id, len(errors) = 0 AS accepted, errors
FROM (
    SELECT DISTINCT request_id,
           if(surface BETWEEN 9 AND 300 AND NOT isnan(surface), [], ['surface'])
           || if(nombre_pieces BETWEEN 1 AND 12, [], ['nombre_pieces'])
           || if(arrondissement BETWEEN 1 AND 20, [], ['arrondissement']) AS errors
    FROM app_requests WHERE kind = 'predict'
)
