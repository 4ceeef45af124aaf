-- Requests per minute, method, route and status.
SELECT date_trunc('minute', ts) AS window_start, http_method, http_route, http_status_code,
       count(*) AS requests
FROM {{served_requests}} GROUP BY ALL
