-- Each request once for every scope and sliding window that holds it.
SELECT served.*, scope, date_trunc('minute', ts) + to_minutes(ahead) AS window_end
FROM {{served_requests}} served
JOIN (VALUES ('api', NULL, 5), ('model', '/prediction/prix', 10),
             ('summary', '/geocodage/adresse', 10)) scopes(scope, route, width)
    ON route IS NULL OR route = http_route
JOIN range(1, 11) steps(ahead) ON ahead <= width
