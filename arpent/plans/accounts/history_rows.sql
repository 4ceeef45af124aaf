-- Both histories in one table, with amounts as doubles.
SELECT 'prediction' AS kind, id, user_id, created_at, surface::DOUBLE AS surface, nb_pieces,
       arrondissement, predicted_price::DOUBLE AS predicted_price
FROM prediction_history
UNION ALL BY NAME
SELECT 'address' AS kind, id, user_id, created_at, address, latitude::DOUBLE AS latitude,
       longitude::DOUBLE AS longitude
FROM address_history
