-- Cumulative response-time histogram per method and route.
SELECT http_method, http_route, le, count(*) FILTER (duration_ms <= 1000 * le::DOUBLE) AS requests,
       sum(duration_ms) / 1000 AS sum_seconds
FROM {{served_requests}},
     unnest(['0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '10.0', '+Inf']) bounds(le)
GROUP BY http_method, http_route, le
