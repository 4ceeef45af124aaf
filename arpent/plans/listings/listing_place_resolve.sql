-- The tidy place of each raw advert, and its Paris postal code.
WITH parts AS (
    SELECT id, regexp_extract(localisation, '(?:^|[^\pL\pN_])(75\d{3})(?:$|[^\pL\pN_])', 1) AS code,
           regexp_replace(replace(localisation, 'paris', ''),
                          '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS rest
    FROM {{folded_listings}}
), places AS (
    SELECT id, coalesce(nullif(code, ''), nullif(upper(rest[1]) || rest[2:], '')) AS localisation
    FROM parts
), numbers AS (
    SELECT *, coalesce(
        try_cast(regexp_extract(localisation, '(?:^|[^\pL\pN_])(75\d{3})(?:$|[^\pL\pN_])', 1)
                 AS INT),
        75000 + try_cast(
            regexp_extract(lower(localisation), '^(\d{1,2})(er|ème|eme|e)?(?:$|[^\pL\pN_])', 1)
            AS INT)) AS code
    FROM places
)
SELECT id, localisation, CASE WHEN code BETWEEN 75001 AND 75020 THEN code::VARCHAR END AS code_paris
FROM numbers
