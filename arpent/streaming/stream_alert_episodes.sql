-- Runs of consecutive breaching minutes that last long enough to fire.
WITH breaches(alert, hold, at_minute) AS (
    SELECT 'http_errors', 2, window_end FROM {{stream_error_share}} WHERE breach
    UNION ALL
    SELECT replace(scope, 'api', 'http') || '_latency', 2, window_end
    FROM {{stream_latency_p95}} WHERE breach
    UNION ALL
    SELECT scope || '_errors', 1, window_end FROM {{stream_service_error_bursts}} WHERE breach
), runs AS (
    SELECT *,
           at_minute - to_minutes(row_number() OVER (PARTITION BY alert ORDER BY at_minute)) AS run
    FROM breaches
)
SELECT alert, min(at_minute) AS pending_at, min(at_minute) + to_minutes(hold) AS firing_at,
       max(at_minute) + to_minutes(1) AS resolved_at
FROM runs GROUP BY alert, hold, run HAVING count(*) > hold
