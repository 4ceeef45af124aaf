-- How often each raw value, null included, occurs per yearly file and column.
SELECT file_year, column_name, value, count(*) AS n_rows
FROM sale_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_year))))
GROUP BY ALL
