-- Sales per 1,000-euro band of price per m².
SELECT low::INT AS borne_min, (low + 1000)::INT AS borne_max,
       low || ' € – ' || (low + 1000) || ' €' AS label,
       (SELECT count(*) FROM flat_sales WHERE prix_m2 >= low AND prix_m2 < low + 1000) AS nb_ventes
FROM range(0, 16000, 1000) bands(low)
