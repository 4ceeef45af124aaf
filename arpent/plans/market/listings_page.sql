-- The second page of 30 mid-sized adverts of site_c, with display texts.
SELECT row_number() OVER (ORDER BY date_scraping DESC, prix_m2, id DESC) AS position,
       id, source, type, prix::DOUBLE AS prix, surface::DOUBLE AS surface, nb_pieces, localisation,
       try_cast(regexp_extract(localisation, '\d\d$') AS INT) AS arrondissement,
       prix_m2::DOUBLE AS prix_m2,
       replace(format('{:,} €', if(abs(prix) % 2 = 0.5, trunc(prix), round(prix))::BIGINT),
               ',', ' ') AS prix_fmt,
       replace(round(surface - if(abs(surface) % 0.2 = 0.05, surface % 0.1, 0), 1) || ' m²',
               '.', ',') AS surface_fmt,
       strftime(date_scraping, '%d/%m/%Y') AS date_fmt,
       count(*) OVER () AS nombre_total, ceil(count(*) OVER () / 30)::BIGINT AS nombre_pages
FROM published_listings
WHERE source = 'site_c' AND surface BETWEEN 20 AND 120
QUALIFY position BETWEEN 31 AND 60
