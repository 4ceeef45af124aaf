-- District shapes with the median price per m² of their four-room sales of 2025.
WITH newest AS (
    SELECT json_extract(document, '$.features[*]') AS features FROM {{valid_documents}}
    WHERE dataset = 'district_shapes' ORDER BY fetched_at DESC, file_id DESC LIMIT 1
), shapes AS (
    SELECT position, try_cast(feature ->> '$.properties.c_ar' AS INT) AS arrondissement,
           feature ->> '$.geometry' AS geometry
    FROM (SELECT generate_subscripts(features, 1)::INT AS position, unnest(features) AS feature
          FROM newest)
), sold AS (
    SELECT arrondissement, count(*) AS n, median((prix_m2 * 100)::BIGINT) / 100 AS middle
    FROM flat_sales WHERE annee_vente = 2025 AND nombre_pieces_principales = 4 GROUP BY 1
)
SELECT position, arrondissement,
       'Paris ' || arrondissement || if(arrondissement = 1, 'er', 'e') AS label,
       middle AS prix_m2_median,
       coalesce(replace(format('{:,} €', round_even(middle, 0)::BIGINT), ',', ' '), 'Aucune vente')
           AS prix_m2_median_fmt,
       replace(format('{:,}', coalesce(n, 0)), ',', ' ') AS nombre_ventes_fmt, geometry
FROM shapes LEFT JOIN sold USING (arrondissement) WHERE arrondissement IS NOT NULL
