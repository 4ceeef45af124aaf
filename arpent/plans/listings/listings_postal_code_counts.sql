-- Master adverts per Paris postal code, and how many of them reach the golden level.
SELECT code_paris, count(*) AS master_rows, count(golden.id) AS golden_rows
FROM {{listings_master}} master
JOIN {{listing_place_resolve}} place ON place.id = master.id
LEFT JOIN {{listings_golden}} golden ON golden.id = master.id
GROUP BY code_paris
