-- The distinct typed adverts whose type is in scope.
SELECT min(id) AS id, raw.source, kind.type, amounts.prix, amounts.surface, amounts.prix_m2,
       amounts.nb_pieces, place.localisation,
       CASE WHEN folded.details IS NOT NULL THEN raw.details END AS details
FROM scraped_listings raw
JOIN {{folded_listings}} folded USING (id)
JOIN {{listing_type_normalize}} kind USING (id)
JOIN {{listing_amounts_parse}} amounts USING (id)
JOIN {{listing_place_resolve}} place USING (id)
WHERE NOT kind.excluded
GROUP BY ALL
