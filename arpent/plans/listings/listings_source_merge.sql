-- The raw adverts of the five sites, as they read after passing through the sites' files.
SELECT id, source,
       CASE WHEN COLUMNS(* EXCLUDE (id, source))
                 NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN')
            THEN COLUMNS(* EXCLUDE (id, source)) END
FROM (
    SELECT * EXCLUDE (date_scraping)
           REPLACE (CASE WHEN source IN ('site_c', 'site_d') THEN prix_m2 END AS prix_m2)
    FROM scraped_listings WHERE source IN ('site_a', 'site_b', 'site_c', 'site_d', 'site_e')
)
