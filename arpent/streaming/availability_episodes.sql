-- The critical alerts, judged minute by minute up to the moment in a table `clock` around this one.
WITH requests AS (
    FROM {{served_requests}}
), minutes AS (
    SELECT unnest(generate_series(date_trunc('minute', min(ts)) + INTERVAL 1 MINUTE, (FROM clock),
                                  INTERVAL 1 MINUTE)) AS judged_at
    FROM requests
), judged AS (
    SELECT judged_at, CASE
        WHEN NOT EXISTS (FROM requests WHERE ts >= judged_at - INTERVAL 1 MINUTE AND ts < judged_at)
            THEN 'service_down'
        WHEN (SELECT arg_max(is_error, (ts, line_id)) FROM requests
              WHERE http_route = '/health' AND (http_status_code = 200 OR is_error)
                AND ts < judged_at) THEN 'database_down' END AS alert
    FROM minutes
), runs AS (
    SELECT judged_at - to_minutes(row_number() OVER (PARTITION BY alert ORDER BY judged_at)) AS run,
           alert, judged_at
    FROM judged WHERE alert IS NOT NULL
)
SELECT alert, min(judged_at) AS pending_at, pending_at + INTERVAL 1 MINUTE AS firing_at,
       nullif(max(judged_at), (FROM clock)) + INTERVAL 1 MINUTE AS resolved_at
FROM runs GROUP BY alert, run HAVING count(*) >= 2
