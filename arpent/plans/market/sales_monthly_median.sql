-- Median sold price per m² of each month, in whole euros.
SELECT strftime(date_mutation, '%Y-%m-01') AS mois,
       round_even(median((prix_m2 * 100)::BIGINT) / 100, 0) AS prix_m2_median
FROM flat_sales GROUP BY mois
