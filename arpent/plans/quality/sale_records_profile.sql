-- Gaps, placeholders, variety and duplicate rows per yearly file and column.
WITH cells AS (
    SELECT * RENAME (n_rows AS n),
           regexp_replace(lower(value), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') IN (
               '', 'non disponible', 'non renseigné', 'non renseigne', 'n/a', 'na', 'nan', 'null',
               'none') AS is_placeholder
    FROM {{sale_value_frequencies}}
), different AS (
    SELECT file_year, count(*) AS n_different FROM (SELECT DISTINCT * FROM sale_records) GROUP BY 1
)
SELECT file_year, column_name, sum(n)::BIGINT AS n_rows,
       sum(if(value IS NULL, n, 0))::BIGINT AS nulls,
       sum(if(is_placeholder, n, 0))::BIGINT AS placeholders,
       sum(if(value IS NULL OR is_placeholder, n, 0))::BIGINT AS problems,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count,
       (sum(n) - max(n_different))::BIGINT AS duplicate_rows
FROM cells JOIN different USING (file_year) GROUP BY file_year, column_name
