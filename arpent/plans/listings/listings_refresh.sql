-- The golden adverts whose amounts are plausible.
SELECT * FROM {{listings_golden}}
WHERE prix BETWEEN 50000 AND 10000000 AND surface BETWEEN 9 AND 500
  AND prix_m2 BETWEEN 2000 AND 50000 AND nb_pieces > 0 AND surface / nb_pieces BETWEEN 8 AND 80
