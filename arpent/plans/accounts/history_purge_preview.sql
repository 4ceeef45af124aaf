-- The ten oldest expired rows of each history, with masked addresses.
SELECT kind || '_history' AS table_name,
       row_number() OVER (PARTITION BY kind ORDER BY created_at, id)::INT AS position,
       id, user_id, created_at,
       if(length(address) > 8, left(address, 8) || '...', repeat('*', length(address)))
           AS address_apercu,
       surface, nb_pieces, arrondissement, predicted_price
FROM {{history_rows}} WHERE created_at < TIMESTAMP '2025-06-16'
QUALIFY position <= 10
