-- The outcome of each request to delete one history row.
WITH requests AS (
    SELECT DISTINCT request_id, received_at, kind, user_id,
           if(kind = 'delete_prediction', prediction_id, address_id) AS target_id
    FROM app_requests WHERE kind IN ('delete_prediction', 'delete_address')
), owned AS (
    SELECT 'delete_prediction' AS kind, id AS target_id, user_id, true AS is_own
    FROM prediction_history
    UNION ALL SELECT 'delete_address', id, user_id, true FROM address_history
)
SELECT request_id, kind, target_id,
       CASE WHEN NOT EXISTS (FROM accounts WHERE id = requests.user_id AND is_active)
                THEN 'forbidden'
            WHEN is_own AND row_number() OVER (PARTITION BY kind, target_id, user_id
                                               ORDER BY received_at, request_id) = 1 THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM requests LEFT JOIN owned USING (kind, target_id, user_id)
