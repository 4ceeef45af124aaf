-- Gaps of more than a minute between successful health checks.
WITH checks AS (
    SELECT * FROM {{served_requests}} WHERE http_route = '/health'
), gaps AS (
    SELECT ts AS last_ok, lead(ts) OVER (ORDER BY ts) AS next_ok
    FROM (SELECT DISTINCT ts FROM checks WHERE http_status_code = 200)
)
SELECT last_ok, next_ok, (epoch_us(next_ok) - epoch_us(last_ok)) / 1e6 AS gap_seconds,
       count(ts) AS failed_checks, if(count(ts) > 0, 'database', 'silent') AS cause
FROM gaps LEFT JOIN (FROM checks WHERE is_error) ON ts > last_ok AND ts < next_ok
WHERE epoch_us(next_ok) - epoch_us(last_ok) > 60000000
GROUP BY last_ok, next_ok
