-- The outcome of each account deletion, with the history rows that go with it.
WITH judged AS (
    SELECT DISTINCT request_id, received_at, target_user_id,
           CASE WHEN NOT coalesce(caller.is_active AND caller.role IN ('admin', 'super_admin'),
                                  false) THEN 'forbidden'
                WHEN target_user_id = user_id THEN 'self'
                WHEN target.id IS NULL THEN 'not_found'
                WHEN target.role = 'super_admin' THEN 'protected' END AS refusal
    FROM app_requests
    LEFT JOIN accounts caller ON caller.id = user_id
    LEFT JOIN accounts target ON target.id = target_user_id
    WHERE kind = 'delete_account'
), outcomes AS (
    SELECT request_id, target_user_id,
           coalesce(refusal, if(row_number() OVER (PARTITION BY target_user_id, refusal
                                                   ORDER BY received_at, request_id) = 1,
                                'deleted', 'not_found')) AS outcome
    FROM judged
)
SELECT *,
       (SELECT count(*) FROM prediction_history
        WHERE user_id = target_user_id AND outcome = 'deleted') AS predictions_deleted,
       (SELECT count(*) FROM address_history
        WHERE user_id = target_user_id AND outcome = 'deleted') AS addresses_deleted
FROM outcomes
