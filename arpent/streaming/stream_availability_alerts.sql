-- The episodes of the critical alerts as they stand on 2026-06-15 at 02:05.
WITH clock AS (SELECT TIMESTAMP '2026-06-15 02:05:00')
FROM {{availability_episodes}}
