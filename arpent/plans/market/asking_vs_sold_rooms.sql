-- Mean asking and 2025 sold price per m² by number of rooms.
WITH sold AS (
    SELECT least(nombre_pieces_principales, 5) AS position, count(*) AS n, avg(prix_m2) AS mean
    FROM flat_sales WHERE annee_vente = 2025 AND nombre_pieces_principales >= 1 GROUP BY 1
), asking AS (
    SELECT least(nb_pieces, 5) AS position, count(*) AS n, avg(prix_m2) AS mean
    FROM published_listings WHERE nb_pieces >= 1 GROUP BY 1
)
SELECT ['1 pièce', '2 pièces', '3 pièces', '4 pièces', '5 pièces et +'][position]
           AS categorie_pieces,
       position, sold.n AS nombre_ventes, asking.n AS nombre_annonces,
       sold.mean AS prix_m2_ventes, asking.mean AS prix_m2_annonces
FROM sold JOIN asking USING (position)
