-- Adverts of site_e, from the headline or else the whole card.
SELECT page_id, position,
       CASE WHEN headline ILIKE '%appartement%' THEN 'Appartement'
            WHEN headline ILIKE '%maison%' THEN 'Maison' END AS type,
       nullif(price, '') AS prix,
       replace(nullif(regexp_extract(headline, '(?i)(\d+(?:[.,]\d+)?)\s*m[²2]', 1), ''), ',', '.')
           || ' m²' AS surface,
       nullif(regexp_extract(headline, '(?i)(\d+)\s*pi[eè]ce', 1), '') || ' pièces' AS nb_pieces,
       nullif(place, '') AS localisation, nullif(paragraph, '') AS details
FROM (SELECT *, coalesce(nullif(title, ''), whole) AS headline FROM {{card_texts}})
WHERE source = 'site_e'
