-- Median price per m² of two-room flats per district: asked on site_b, and sold in 2025.
WITH asking AS (
    SELECT right(localisation, 2)::INT AS arrondissement,
           median(prix_m2::DOUBLE) AS prix_m2_annonces
    FROM published_listings
    WHERE source = 'site_b' AND nb_pieces = 2 AND surface BETWEEN 25 AND 60
      AND regexp_matches(localisation, '\d\d$')
    GROUP BY 1
), sold AS (
    SELECT arrondissement, median(prix_m2::DOUBLE) AS prix_m2_ventes FROM flat_sales
    WHERE annee_vente = 2025 AND nombre_pieces_principales = 2
      AND surface_reelle_bati BETWEEN 25 AND 60
    GROUP BY 1
)
SELECT * FROM asking FULL JOIN sold USING (arrondissement)
