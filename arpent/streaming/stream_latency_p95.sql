-- Bucket-based 95th percentile of response time per scope and sliding window.
WITH scopes(scope, allowed, bounds) AS (
    VALUES ('api', 2, [0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]),
           ('model', 2,
            [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10]),
           ('summary', 20, [0.5, 1, 2.5, 5, 10, 20, 30, 60])
), cumulative AS (
    SELECT scope, window_end, allowed, bound, count(*) AS n,
           count(*) FILTER (duration_ms <= 1000 * bound) AS reached
    FROM {{windowed_requests}}
    JOIN (SELECT *, unnest(bounds)::DECIMAL(5, 3) AS bound FROM scopes) USING (scope)
    GROUP BY ALL
), buckets AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS low, lag(reached, 1, 0) OVER rising AS earlier,
           reached >= 0.95 * n AS suffices, lead(bound) OVER rising IS NULL AS is_last
    FROM cumulative WINDOW rising AS (PARTITION BY scope, window_end ORDER BY bound)
)
SELECT scope, window_end, n AS requests,
       if(suffices, low + (bound - low) * (0.95 * n - earlier) / (reached - earlier), bound)::DOUBLE
           AS p95_seconds,
       if(suffices, (bound - low) * (0.95 * n - earlier) > (allowed - low) * (reached - earlier),
          bound > allowed) AS breach
FROM buckets WHERE earlier < 0.95 * n AND (suffices OR is_last)
