-- Asking against 2025 sold prices per district, ranked by the gap between their means.
WITH sold AS (
    SELECT arrondissement, count(*) AS n, avg(prix_m2) AS mean, median(prix_m2::DOUBLE) AS middle
    FROM flat_sales WHERE annee_vente = 2025 GROUP BY 1
), asking AS (
    SELECT try_cast(regexp_extract(localisation, '750([0-9]{2})', 1) AS INT) AS arrondissement,
           count(*) AS n, avg(prix_m2) AS mean, median(prix_m2::DOUBLE) AS middle
    FROM published_listings GROUP BY 1
), gaps AS (
    SELECT arrondissement, sold.n AS nombre_ventes, asking.n AS nombre_annonces,
           sold.mean AS prix_m2_ventes, asking.mean AS prix_m2_annonces,
           sold.middle AS median_ventes, asking.middle AS median_annonces,
           asking.mean - sold.mean AS ecart_euros,
           100 * (asking.mean - sold.mean) / nullif(sold.mean, 0) AS ecart_pourcentage
    FROM sold JOIN asking USING (arrondissement)
)
SELECT *, row_number() OVER (ORDER BY ecart_pourcentage DESC NULLS LAST, arrondissement)::INT
              AS position
FROM gaps
