-- The final golden adverts when the raw ones are the cards of the captured pages.
WITH cards AS (
    SELECT *, 'site_a' AS source FROM {{site_a_cards_extract}}
    UNION ALL BY NAME SELECT *, 'site_b' AS source FROM {{site_b_cards_extract}}
    UNION ALL BY NAME SELECT *, 'site_c' AS source FROM {{site_c_cards_extract}}
    UNION ALL BY NAME SELECT *, 'site_d' AS source FROM {{site_d_cards_extract}}
    UNION ALL BY NAME SELECT *, 'site_e' AS source FROM {{site_e_cards_extract}}
), scraped_listings AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY page_id, position) AS id, * EXCLUDE (page_id, position),
           NULL::TIMESTAMP AS date_scraping
    FROM cards
)
SELECT * EXCLUDE (id) FROM {{listings_refresh}}
