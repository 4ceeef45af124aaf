-- Headline figures of the adverts of the 15th district.
SELECT count(*) AS nombre_annonces, median(prix::DOUBLE) AS prix_median,
       median(prix_m2::DOUBLE) AS prix_m2_median,
       strftime(max(date_scraping), '%Y-%m-%d') AS date_mise_a_jour
FROM published_listings WHERE localisation = '75015'
