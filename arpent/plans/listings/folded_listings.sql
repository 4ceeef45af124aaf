-- The raw adverts' texts, lower-cased and trimmed, with placeholders turned into nulls.
SELECT id,
       CASE WHEN COLUMNS(* EXCLUDE (id)) NOT IN (
                '', 'non disponible', 'n/a', 'na', 'null', 'none', 'nan', 'non renseigné',
                'non renseigne')
            THEN COLUMNS(* EXCLUDE (id)) END
FROM (
    SELECT id, regexp_replace(lower(COLUMNS(* EXCLUDE (id, source, date_scraping))),
                              '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM scraped_listings
)
