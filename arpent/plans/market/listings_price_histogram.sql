-- Adverts per 250,000-euro band of price, with an open top band.
SELECT k::INT AS position,
       if(k = 13, '3 M€ et plus', (k - 1) * 250 || ' k€ – ' || k * 250 || ' k€') AS label,
       count(*) FILTER (prix >= (k - 1) * 250000 AND (k = 13 OR prix < k * 250000))
           AS nombre_annonces
FROM range(1, 14) bands(k), published_listings GROUP BY k
