-- The hundred newest rows of each history that have an account.
SELECT kind,
       row_number() OVER (PARTITION BY kind ORDER BY h.created_at DESC, h.id DESC)::INT AS position,
       h.id, user_id, email AS user_email, first_name, last_name, h.created_at, surface, nb_pieces,
       arrondissement, predicted_price, address, latitude, longitude
FROM {{history_rows}} h JOIN accounts ON accounts.id = user_id
QUALIFY position <= 100
