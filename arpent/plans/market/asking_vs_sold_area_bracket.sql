-- Mean asking and 2025 sold price per m² by size of flat.
WITH brackets(tranche_surface, position, above, up_to) AS (
    VALUES ('0-20 m²', 1, 0, 20), ('20-40 m²', 2, 20, 40), ('40-60 m²', 3, 40, 60),
           ('60-100 m²', 4, 60, 100), ('100 m² et +', 5, 100, 100000000)
), sold AS (
    SELECT tranche_surface, position, count(*) AS n, avg(prix_m2) AS mean
    FROM flat_sales JOIN brackets ON surface_reelle_bati > above AND surface_reelle_bati <= up_to
    WHERE annee_vente = 2025 GROUP BY ALL
), asking AS (
    SELECT position, count(*) AS n, avg(prix_m2) AS mean
    FROM published_listings JOIN brackets ON surface > above AND surface <= up_to GROUP BY ALL
)
SELECT tranche_surface, position, sold.n AS nombre_ventes, asking.n AS nombre_annonces,
       sold.mean AS prix_m2_ventes, asking.mean AS prix_m2_annonces
FROM sold JOIN asking USING (position)
