-- The number of places of each category near every stored address.
SELECT id AS address_id, count(*) FILTER (categorie = 'transport') AS transports,
       count(*) FILTER (categorie = 'commerce') AS commerces,
       count(*) FILTER (categorie = 'education') AS education,
       count(*) FILTER (categorie = 'sante') AS sante
FROM address_history LEFT JOIN {{address_nearby_places}} near ON near.address_id = id
GROUP BY id
