-- The five checks on the training data, and whether all of them pass.
WITH checks(check_name, observed) AS (
    SELECT 'enough_rows', count(*) FROM flat_sales
    UNION ALL SELECT 'columns_present', 0
    UNION ALL SELECT 'no_missing', count(*) FROM flat_sales
    WHERE surface_reelle_bati IS NULL OR nombre_pieces_principales IS NULL
       OR valeur_fonciere IS NULL OR arrondissement IS NULL
    UNION ALL SELECT 'valid_values', count(*) FROM flat_sales
    WHERE surface_reelle_bati <= 0 OR nombre_pieces_principales <= 0 OR valeur_fonciere <= 0
       OR arrondissement NOT BETWEEN 1 AND 20
    UNION ALL SELECT 'all_districts', count(*)
    FROM range(1, 21) districts(n)
    FULL JOIN (SELECT DISTINCT arrondissement FROM flat_sales) ON arrondissement = n
    WHERE n IS NULL OR arrondissement IS NULL
)
SELECT *, bool_and(passed) OVER () AS gate_open
FROM (SELECT *, if(check_name = 'enough_rows', observed >= 100000, observed = 0) AS passed
      FROM checks)
