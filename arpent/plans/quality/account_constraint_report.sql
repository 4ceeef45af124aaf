-- Violations of each constraint on accounts and histories.
WITH account_checks AS (
    SELECT 'accounts' AS table_name, id, replace(email, ' ', '') = '' AS email_blank,
           length(email) > 255 AS email_too_long,
           coalesce(length(first_name) > 100 OR length(last_name) > 100, false) AS name_too_long,
           role NOT IN ('user', 'admin', 'super_admin') AS role_unknown,
           count(*) OVER (PARTITION BY lower(email)) > 1 AS email_duplicate
    FROM accounts
), prediction_checks AS (
    SELECT 'prediction_history' AS table_name, id, surface <= 0 AS surface_not_positive,
           nb_pieces <= 0 AS rooms_not_positive,
           arrondissement NOT BETWEEN 1 AND 20 AS district_out_of_range,
           predicted_price < 0 AS price_negative,
           user_id NOT IN (SELECT id FROM accounts) AS user_unknown
    FROM prediction_history
), address_checks AS (
    SELECT 'address_history' AS table_name, id, replace(address, ' ', '') = '' AS address_blank,
           abs(latitude) > 90 AS latitude_out_of_range,
           abs(longitude) > 180 AS longitude_out_of_range,
           user_id NOT IN (SELECT id FROM accounts) AS user_unknown
    FROM address_history
), checks AS (
    -- The row without an id keeps the rules of an empty table in the report.
    FROM (FROM account_checks UNION ALL BY NAME SELECT 'accounts' AS table_name)
    UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, id))))
    UNION ALL
    FROM (FROM prediction_checks UNION ALL BY NAME SELECT 'prediction_history' AS table_name)
    UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, id))))
    UNION ALL
    FROM (FROM address_checks UNION ALL BY NAME SELECT 'address_history' AS table_name)
    UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (table_name, id))))
)
SELECT table_name, rule, count(id) AS checked, count(*) FILTER (broken) AS violations,
       min(id) FILTER (broken) AS first_id
FROM checks GROUP BY table_name, rule
