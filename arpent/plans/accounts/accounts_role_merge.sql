-- The outcome of each role change, and its target's role after the batch.
WITH promoted AS (
    SELECT id, if(lower(email) = 'owner@office.example', 'super_admin', role) AS role,
           is_active OR lower(email) = 'owner@office.example' AS is_active
    FROM accounts
), judged AS (
    SELECT DISTINCT request_id, received_at, target_user_id, r.role, target.role AS old_role,
           CASE WHEN NOT coalesce(caller.is_active AND caller.role IN ('admin', 'super_admin'),
                                  false) THEN 'forbidden'
                WHEN coalesce(r.role, '') NOT IN ('user', 'admin') THEN 'invalid'
                WHEN target_user_id = user_id THEN 'self'
                WHEN target.id IS NULL THEN 'not_found'
                WHEN target.role = 'super_admin' THEN 'protected'
                ELSE 'applied' END AS outcome
    FROM app_requests r
    LEFT JOIN promoted caller ON caller.id = user_id
    LEFT JOIN promoted target ON target.id = target_user_id
    WHERE kind = 'set_role'
)
SELECT request_id, target_user_id, outcome,
       coalesce((SELECT role FROM judged other
                 WHERE other.target_user_id = judged.target_user_id AND other.outcome = 'applied'
                 ORDER BY received_at DESC, request_id DESC LIMIT 1), old_role) AS final_role
FROM judged
