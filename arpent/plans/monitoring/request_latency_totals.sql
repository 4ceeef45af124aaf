-- Mean and bucket-based 95th percentile of response time per scope, over the whole log.
WITH scopes(scope, route, bounds) AS (
    VALUES ('api', NULL, [0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]),
           ('model', '/prediction/prix',
            [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]),
           ('summary', '/geocodage/adresse', [0.5, 1, 2.5, 5, 10, 20, 30, 60])
), cumulative AS (
    SELECT scope, bound, count(*) AS n, avg(duration_ms) / 1000 AS mean_seconds,
           count(*) FILTER (duration_ms <= 1000 * bound) AS reached
    FROM {{served_requests}}
    JOIN (SELECT *, unnest(bounds)::DECIMAL(5, 3) AS bound FROM scopes)
        ON route IS NULL OR route = http_route
    GROUP BY ALL
), buckets AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS low, lag(reached, 1, 0) OVER rising AS earlier,
           reached >= 0.95 * n AS suffices, lead(bound) OVER rising IS NULL AS is_last
    FROM cumulative WINDOW rising AS (PARTITION BY scope ORDER BY bound)
)
SELECT scope, n AS requests, mean_seconds,
       if(suffices, low + (bound - low) * (0.95 * n - earlier) / (reached - earlier), bound)::DOUBLE
           AS p95_seconds
FROM buckets WHERE earlier < 0.95 * n AND (suffices OR is_last)
