-- Adverts of site_b, with the facts taken from their block if there is one.
SELECT page_id, position, nullif(trim(split_part(title, '•', 1)), '') AS type,
       nullif(price, '') AS prix,
       nullif(regexp_extract(coalesce(facts_block, whole), '(?i)(\d+)\s*m[²2]', 1), '') || ' m²'
           AS surface,
       nullif(regexp_extract(coalesce(facts_block, whole), '(?i)(\d+)\s*pièce', 1), '') || ' pièces'
           AS nb_pieces,
       nullif(place, '') AS localisation, nullif(blurb, '') AS details
FROM {{card_texts}} WHERE source = 'site_b'
