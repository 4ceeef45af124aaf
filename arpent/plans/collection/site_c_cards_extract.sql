-- Adverts of site_c, with the listed facts searched one by one.
SELECT page_id, position, nullif(title, '') AS type, nullif(price, '') AS prix,
       nullif(price_m2, '') AS prix_m2,
       flatten([regexp_extract_all(fact, '\d+([.,]\d+)?\s*m²') FOR fact IN facts])[1] AS surface,
       flatten([regexp_extract_all(fact, '(?i)(\d+)\s*pièce', 1) FOR fact IN facts])[1] || ' pièces'
           AS nb_pieces,
       nullif(place, '') AS localisation,
       nullif(if(length(whole) > 160, left(whole, 160) || '…', whole), '') AS details
FROM {{card_texts}} WHERE source = 'site_c'
