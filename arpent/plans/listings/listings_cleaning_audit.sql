-- Per source, the step at which each raw advert is lost, and the gaps that free text fills.
SELECT raw.source, count(*) AS raw_rows,
       count(*) FILTER (kind.excluded) AS excluded_type,
       count(*) FILTER (NOT kind.excluded AND m.id IS NULL) AS duplicates,
       count(m.id) FILTER (code_paris IS NULL) AS outside_paris,
       count(m.id) FILTER (code_paris IS NOT NULL AND golden.id IS NULL) AS incomplete,
       count(golden.id) - count(kept.id) AS anomalies,
       count(kept.id) AS final_rows,
       count(m.id) - count(m.prix) AS missing_prix,
       count(m.id) - count(m.surface) AS missing_surface,
       count(m.id) - count(m.nb_pieces) AS missing_nb_pieces,
       count(m.id) - count(m.prix_m2) AS missing_prix_m2,
       count(found.prix) FILTER (m.prix IS NULL) AS filled_prix,
       count(found.surface) FILTER (m.surface IS NULL) AS filled_surface,
       count(found.nb_pieces) FILTER (m.nb_pieces IS NULL) AS filled_nb_pieces,
       count(found.prix_m2) FILTER (m.prix_m2 IS NULL) AS filled_prix_m2
FROM scraped_listings raw
JOIN {{listing_type_normalize}} kind ON kind.id = raw.id
JOIN {{listing_place_resolve}} place ON place.id = raw.id
LEFT JOIN {{listings_master}} m ON m.id = raw.id
LEFT JOIN {{listing_details_extract}} found ON found.id = m.id
LEFT JOIN {{listings_golden}} golden ON golden.id = raw.id
LEFT JOIN {{listings_refresh}} kept ON kept.id = raw.id
GROUP BY raw.source
