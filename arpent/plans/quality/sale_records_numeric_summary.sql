-- Distribution of the numeric fields per yearly file.
WITH parsed AS (
    SELECT file_year, column_name,
           try_cast(regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
                    AS DOUBLE) AS number
    FROM sale_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        valeur_fonciere, surface_reelle_bati, nombre_pieces_principales, longitude, latitude))
)
SELECT file_year, column_name, count(x) AS n_numbers,
       count(*) FILTER (coalesce(x, 0) = 0) AS missing_or_zero, count(*) FILTER (x > 0) AS positive,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum, avg(x) AS mean, stddev_samp(x) AS stddev
FROM (SELECT *, CASE WHEN isfinite(number) THEN number END AS x FROM parsed)
GROUP BY file_year, column_name
