-- Pearson correlation of every pair of encoded columns, computed row by row.
WITH encoded AS (
    SELECT * FROM {{sales_feature_table}}
), located AS (
    SELECT id, arrondissement FROM flat_sales WHERE id IN (SELECT id FROM encoded)
), cells AS (
    -- A row of nulls keeps the scaled columns in the matrix of an empty table.
    SELECT id, feature, x FROM (FROM encoded UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('_norm')))
    UNION ALL
    SELECT id, 'arrondissement_' || district, (arrondissement = district)::INT
    FROM located, (SELECT DISTINCT arrondissement AS district FROM located)
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.id IS NOT DISTINCT FROM b.id GROUP BY a.feature, b.feature
