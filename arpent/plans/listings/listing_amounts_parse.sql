-- The displayed amounts of each raw advert as numbers.
WITH stripped AS (
    SELECT id, nb_pieces, split_part(prix, '€', 1) AS prix, replace(surface, 'm2', '') AS surface,
           replace(replace(prix_m2, '/m2', ''), '/ m2', '') AS prix_m2
    FROM {{folded_listings}}
), numbers AS (
    SELECT id, nb_pieces,
           try_cast(regexp_replace(replace(COLUMNS('prix|surface'), ',', '.'), '[^0-9.]', '', 'g')
                    AS DOUBLE)
    FROM stripped
), unrounded AS (
    SELECT *, coalesce(prix_m2, CASE WHEN surface > 0 THEN prix / surface END) AS unit_price,
           try_cast(unit_price::VARCHAR AS DECIMAL(35, 18)) * 100 AS cents
    FROM numbers
)
SELECT id, prix, surface,
       coalesce(if(cents % 2 = 0.5, floor(cents), round(cents))::DOUBLE / 100, unit_price)
           AS prix_m2,
       if(nb_pieces LIKE '%studio%', 1, try_cast(regexp_extract(nb_pieces, '\d+') AS INT))
           AS nb_pieces
FROM unrounded
