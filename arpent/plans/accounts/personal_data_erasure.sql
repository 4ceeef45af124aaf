-- Every row to erase on 2026-06-16, with the first reason that applies.
WITH closed AS (
    SELECT target_user_id AS id FROM {{accounts_delete_cascade}} WHERE outcome = 'deleted'
), withdrawn AS (
    SELECT kind, target_id FROM {{history_owner_delete}} WHERE outcome = 'deleted'
), judged AS (
    SELECT kind || '_history' AS table_name, id,
           CASE WHEN user_id IN (FROM closed) THEN 'account_deleted'
                WHEN EXISTS (FROM withdrawn WHERE withdrawn.kind = 'delete_' || history.kind
                                              AND target_id = id) THEN 'owner_deleted'
                WHEN user_id NOT IN (SELECT id FROM accounts) THEN 'no_account'
                WHEN created_at < TIMESTAMP '2025-06-16' THEN 'expired' END AS reason
    FROM {{history_rows}} history
)
FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT 'accounts', id, 'account_deleted' FROM closed
