-- The final golden adverts, with the latest capture time among their copies.
WITH sightings AS (
    SELECT min(id) AS id, max(date_scraping) AS date_scraping
    FROM scraped_listings raw
    JOIN {{folded_listings}} folded USING (id)
    JOIN {{listing_type_normalize}} kind USING (id)
    JOIN {{listing_amounts_parse}} amounts USING (id)
    JOIN {{listing_place_resolve}} place USING (id)
    GROUP BY raw.source, kind.type, amounts.prix, amounts.surface, amounts.prix_m2,
             amounts.nb_pieces, place.localisation,
             CASE WHEN folded.details IS NOT NULL THEN raw.details END
)
SELECT * FROM {{listings_refresh}} JOIN sightings USING (id)
