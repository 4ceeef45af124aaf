-- Sold and asking medians, shop score and number of estimates of the twenty districts.
WITH sold AS (
    SELECT arrondissement, count(*) AS n, median(prix_m2::DOUBLE) AS middle
    FROM flat_sales WHERE annee_vente = 2025 GROUP BY 1
), asking AS (
    SELECT localisation, count(*) AS n, median(prix_m2::DOUBLE) AS middle
    FROM published_listings GROUP BY 1
), shops AS (
    SELECT arrondissement, max(score_arrondissement) AS score
    FROM {{district_shop_scores}} GROUP BY 1
)
SELECT district::INT AS arrondissement, coalesce(sold.n, 0) AS nombre_ventes,
       sold.middle AS prix_m2_ventes, coalesce(asking.n, 0) AS nombre_annonces,
       asking.middle AS prix_m2_annonces,
       100 * (asking.middle - sold.middle) / nullif(sold.middle, 0) AS ecart_pourcentage,
       shops.score AS score_commerces,
       (SELECT count(*) FROM prediction_history p WHERE p.arrondissement = district)
           AS nombre_predictions
FROM range(1, 21) districts(district)
LEFT JOIN sold ON sold.arrondissement = district
LEFT JOIN asking ON localisation = (75000 + district)::VARCHAR
LEFT JOIN shops ON shops.arrondissement = district
