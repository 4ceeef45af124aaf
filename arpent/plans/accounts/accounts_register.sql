-- The outcome of each registration.
WITH requests AS (
    SELECT DISTINCT request_id, received_at,
           regexp_replace(COLUMNS('^(email|first_name|last_name)$'),
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
           length(email) BETWEEN 5 AND 255 AND coalesce(length(first_name), 0) <= 100
               AND coalesce(length(last_name), 0) <= 100 AND role IS NULL AS within_limits
    FROM app_requests WHERE kind = 'register'
), checked AS (
    SELECT * REPLACE (lower(email) AS email),
           coalesce(within_limits AND regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
                    AND NOT regexp_matches(email, '[\s\v\x{85}\pZ]'), false) AS is_valid
    FROM requests
)
SELECT request_id, email, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN email IN (SELECT lower(email) FROM accounts) THEN 'exists'
            WHEN row_number() OVER (PARTITION BY email, is_valid
                                    ORDER BY received_at, request_id) > 1 THEN 'duplicate'
            ELSE 'created' END AS outcome
FROM checked
