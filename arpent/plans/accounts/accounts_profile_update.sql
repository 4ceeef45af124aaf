-- The outcome of each name change, with the caller's names after all of them.
WITH judged AS (
    SELECT DISTINCT request_id, received_at, user_id, sent_fields,
           nullif(regexp_replace(COLUMNS('_name$'), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'),
                  ''),
           CASE WHEN NOT EXISTS (FROM accounts WHERE id = user_id AND is_active) THEN 'forbidden'
                WHEN len([field FOR field IN sent_fields
                          IF coalesce(field, '') NOT IN ('first_name', 'last_name')]) > 0
                     OR 'first_name' IN sent_fields AND length(first_name) > 100
                     OR 'last_name' IN sent_fields AND length(last_name) > 100 THEN 'invalid'
                WHEN coalesce(len(sent_fields), 0) = 0 THEN 'empty'
                ELSE 'applied' END AS outcome
    FROM profile_requests
), last_sent AS (
    SELECT user_id, field, if(field = 'first_name', first_name, last_name) AS name
    FROM (SELECT *, unnest(sent_fields) AS field FROM judged WHERE outcome = 'applied')
    QUALIFY row_number() OVER (PARTITION BY user_id, field
                               ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT request_id, judged.user_id, outcome,
       if(given.field IS NULL, accounts.first_name, given.name) AS final_first_name,
       if(family.field IS NULL, accounts.last_name, family.name) AS final_last_name
FROM judged
LEFT JOIN accounts ON id = judged.user_id
LEFT JOIN last_sent given ON given.user_id = id AND given.field = 'first_name'
LEFT JOIN last_sent family ON family.user_id = id AND family.field = 'last_name'
