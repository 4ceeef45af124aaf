-- Counters of accounts and histories.
SELECT count(*) AS total_users,
       count(*) FILTER (role IN ('admin', 'super_admin')) AS total_admins,
       count(*) FILTER (role = 'user') AS total_regular_users,
       count(*) FILTER (is_active) AS total_active_users,
       (SELECT count(*) FROM prediction_history) AS total_predictions,
       (SELECT count(*) FROM address_history) AS total_addresses
FROM accounts
