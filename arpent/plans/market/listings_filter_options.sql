-- Area range and choices for the advert filters.
SELECT min(surface)::DOUBLE AS surface_min, max(surface)::DOUBLE AS surface_max,
       coalesce((SELECT list(n::INT ORDER BY n) FROM range(1, 21) districts(n)
                 WHERE (75000 + n)::VARCHAR IN (SELECT localisation FROM published_listings)), [])
           AS arrondissements,
       coalesce(list_sort(list(DISTINCT nb_pieces)), []) AS pieces,
       coalesce(list_sort(list(DISTINCT source)), []) AS sources
FROM published_listings
