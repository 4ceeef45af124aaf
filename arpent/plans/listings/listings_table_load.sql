-- Stored, loaded and rejected adverts per level and source.
WITH adverts AS (
    SELECT 'golden' AS level, source, 'stored' AS fate FROM published_listings
    UNION ALL
    SELECT 'source', source, if(length(source) <= 100, 'loaded', 'rejected') FROM scraped_listings
    UNION ALL
    SELECT 'master', source, if(length(source) <= 100, 'loaded', 'rejected')
    FROM {{listings_master}}
    UNION ALL
    SELECT 'golden', source, if(length(source) <= 100 AND length(type) <= 50, 'loaded', 'rejected')
    FROM {{listings_refresh}}
)
SELECT level, source, count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'loaded') AS rows_loaded,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       count(*) FILTER (fate <> 'rejected') AS rows_after
FROM adverts GROUP BY level, source
