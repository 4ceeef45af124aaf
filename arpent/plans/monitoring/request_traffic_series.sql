-- Requests per quarter of an hour, once by route and once by status.
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS period_start, dimension, label, count(*) AS requests
FROM (SELECT ts, http_route AS route, http_status_code::VARCHAR AS status FROM {{served_requests}})
UNPIVOT (label FOR dimension IN (route, status))
GROUP BY ALL
