-- Adverts of site_d, from headline and tags.
SELECT page_id, position,
       CASE WHEN title ILIKE '%appartement%' THEN 'Appartement'
            WHEN title ILIKE '%maison%' THEN 'Maison' END AS type,
       nullif(price, '') AS prix, nullif(price_m2, '') AS prix_m2,
       nullif(regexp_extract(title, '(?i)\d+\s*m[²2]'), '') AS surface,
       nullif(regexp_extract(title, '(?i)\d+\s*pièces?'), '') AS nb_pieces,
       nullif(place, '') AS localisation, tags AS details
FROM {{card_texts}} WHERE source = 'site_d'
