-- Adverts of site_a, with the facts found in the card's running text.
SELECT page_id, position, nullif(title, '') AS type, nullif(price, '') AS prix,
       nullif(regexp_extract(whole, '(?i)(\d+)\s*m[²2]', 1), '') || ' m²' AS surface,
       nullif(regexp_extract(whole, '(?i)(\d+)\s*pièce', 1), '') || ' pièces' AS nb_pieces,
       coalesce(
           upper(nullif(regexp_extract(whole, '(?i)paris\s*\d{5}'), '')),
           nullif(
               regexp_extract(regexp_replace(card, '<[^>]*>', '<', 'g') || '<',
                              '(?i)(paris(?:[^\pL\pN_<][^<]*)?)<', 1)
                   .replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>')
                   .replace('&amp;', '&').regexp_replace('[\s\v\x{85}\pZ]+', ' ', 'g').trim(),
               '')
       ) AS localisation,
       nullif(blurb, '') AS details
FROM {{card_texts}} WHERE source = 'site_a'
