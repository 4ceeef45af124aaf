-- Mean response time per route and sliding five minutes.
SELECT window_end, http_route, count(*) AS requests, avg(duration_ms) / 1000 AS mean_seconds
FROM {{windowed_requests}} WHERE scope = 'api' GROUP BY ALL
