-- All history rows, numbered from the newest within each user and kind.
SELECT kind, id, user_id,
       row_number() OVER (PARTITION BY kind, user_id ORDER BY created_at DESC, id DESC) AS position,
       created_at, predicted_price,
       CASE WHEN surface > 0 THEN predicted_price / surface END AS prix_m2, address
FROM {{history_rows}}
