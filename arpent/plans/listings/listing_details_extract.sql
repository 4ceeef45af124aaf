-- The first mention of each amount in a raw advert's free text.
SELECT id,
       try_cast(replace(regexp_extract(text, '(\d[\d\s]{2,})\s*€', 1), ' ', '') AS DOUBLE) AS prix,
       try_cast(replace(regexp_extract(text, '(\d+(?:[,.]\d+)?)\s*m[²2]', 1), ',', '.') AS DOUBLE)
           AS surface,
       if(text LIKE '%studio%', 1, try_cast(regexp_extract(text, '(\d+)\s*pi[eè]ce', 1) AS INT))
           AS nb_pieces,
       try_cast(replace(regexp_extract(text, '(\d[\d\s]*)\s*€\s*/\s*m[²2]', 1), ' ', '') AS DOUBLE)
           AS prix_m2
FROM (SELECT id, regexp_replace(lower(details), '[\s\v\x{85}\pZ]', ' ', 'g') AS text
      FROM scraped_listings)
