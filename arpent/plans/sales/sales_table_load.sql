-- Stored, loaded and rejected sales per year, and the value stored afterwards.
WITH sales AS (
    SELECT annee_vente, 'stored' AS fate, valeur_fonciere FROM flat_sales
    UNION ALL
    SELECT annee_vente,
           if(length(id_mutation) <= 50 AND length(code_postal) <= 10
                  AND length(nom_commune) <= 100 AND adresse_nom_voie IS NOT NULL
                  AND date_mutation IS NOT NULL AND nombre_pieces_principales IS NOT NULL
                  AND abs(longitude) < 10000 AND abs(latitude) < 10000,
              'loaded', 'rejected'),
           valeur_fonciere::VARCHAR::DECIMAL(12, 2)
    FROM {{sales_clean}}
)
SELECT annee_vente, count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'loaded') AS rows_loaded,
       count(*) FILTER (fate = 'rejected') AS rows_rejected,
       count(*) FILTER (fate <> 'rejected') AS rows_after,
       coalesce(sum(valeur_fonciere) FILTER (fate <> 'rejected'), 0)::DOUBLE AS total_value
FROM sales GROUP BY annee_vente
