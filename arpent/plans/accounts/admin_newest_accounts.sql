-- The hundred newest accounts.
SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::INT AS position,
       * EXCLUDE (updated_at)
FROM accounts QUALIFY position <= 100
