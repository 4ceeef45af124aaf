-- Gaps, placeholders, variety and duplicate rows per raw advert field.
WITH adverts AS (
    SELECT * EXCLUDE (id, date_scraping) FROM scraped_listings
), cells AS (
    SELECT column_name, value, count(*) AS n,
           regexp_replace(lower(value), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') IN (
               '', 'non disponible', 'non renseigné', 'non renseigne', 'n/a', 'na', 'nan', 'null',
               'none') AS is_placeholder
    FROM adverts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
    -- Cells that count nothing keep every field in the profile of an empty table.
    UNION ALL BY NAME
    SELECT unnest(['source', 'type', 'prix', 'surface', 'nb_pieces', 'localisation', 'details',
                   'prix_m2']) AS column_name, 0 AS n
)
SELECT column_name, sum(n)::BIGINT AS n_rows, sum(if(value IS NULL, n, 0))::BIGINT AS nulls,
       sum(if(is_placeholder, n, 0))::BIGINT AS placeholders,
       sum(if(value IS NULL OR is_placeholder, n, 0))::BIGINT AS problems,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count,
       (sum(n) - (SELECT count(*) FROM (SELECT DISTINCT * FROM adverts)))::BIGINT AS duplicate_rows
FROM cells GROUP BY column_name
