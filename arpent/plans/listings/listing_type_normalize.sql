-- The property type of each raw advert, and whether it is out of scope.
WITH labels AS (
    SELECT id, concat(type, ' ', details) AS words,
           split_part(type, ' à ', 1).regexp_replace('[\s\v\x{85}\pZ]+$', '')
               .split_part(' a ', 1).regexp_replace('[\s\v\x{85}\pZ]+$', '') AS head
    FROM {{folded_listings}}
), typed AS (
    SELECT id, CASE WHEN regexp_matches(words, 'appart|studio|duplex|loft') THEN 'Appartement'
                    WHEN regexp_matches(words, 'maison|villa') THEN 'Maison'
                    WHEN regexp_matches(words, 'local|locaux') THEN 'Locaux'
                    ELSE nullif(upper(head[1]) || head[2:], '') END AS type
    FROM labels
)
SELECT *, coalesce(regexp_matches(
    lower(type), 'péniche|peniche|viager|hôtel|hotel|immeuble|propriété|propriete'), false
) AS excluded
FROM typed
