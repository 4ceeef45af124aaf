-- Kinds of deed, kinds of lot and the twenty commonest postal codes per yearly file.
SELECT file_year, column_name,
       row_number() OVER (PARTITION BY file_year, column_name
                          ORDER BY n_rows DESC, value NULLS LAST)::INT AS position,
       value, n_rows
FROM {{sale_value_frequencies}}
WHERE column_name IN ('nature_mutation', 'type_local', 'code_postal')
QUALIFY column_name <> 'code_postal' OR position <= 20
