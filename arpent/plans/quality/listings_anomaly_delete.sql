-- What each advert rule finds, removes and leaves when the rules run in order.
WITH rules(position, type_anomalie) AS (
    VALUES (1, 'prix_aberrant'), (2, 'surface_aberrante'), (3, 'prix_m2_aberrant'),
           (4, 'pieces_incoherentes'), (5, 'localisation_invalide')
), hits AS (
    SELECT position, type_anomalie, id, position = min(position) OVER (PARTITION BY id) AS removes
    FROM rules LEFT JOIN {{listings_anomaly_rows}} USING (type_anomalie)
), counts AS (
    SELECT position, type_anomalie, count(id) AS total,
           count(id) FILTER (removes) AS lignes_supprimees
    FROM hits GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM published_listings)
           - sum(lignes_supprimees) OVER (ORDER BY position))::BIGINT AS lignes_restantes
FROM counts
