-- Totals for the service, the price model and the text summary.
WITH served AS (
    SELECT *, http_route = '/prediction/prix' AS is_model,
           http_route = '/geocodage/adresse' AS is_summary
    FROM {{served_requests}}
), cumulative AS (
    SELECT bound, count(*) AS n, count(*) FILTER (duration_ms <= 1000 * bound) AS reached
    FROM served, unnest([0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]) bounds(bound) GROUP BY bound
), buckets AS (
    SELECT *, lag(bound, 1, 0) OVER rising AS low, lag(reached, 1, 0) OVER rising AS earlier
    FROM cumulative WINDOW rising AS (ORDER BY bound)
)
SELECT count(*) AS requests, 100 * count(*) FILTER (is_error) / greatest(count(*), 1) AS error_pct,
       coalesce((SELECT low + (bound - low) * (0.95 * n - earlier) / (reached - earlier)
                 FROM buckets WHERE reached >= 0.95 * n ORDER BY bound LIMIT 1),
                if(count(*) = 0, 0, 10))::DOUBLE AS p95_seconds,
       count(*) FILTER (event = 'api_request_failed') AS exceptions,
       count(*) FILTER (is_model AND http_status_code = 200) AS predictions,
       count(*) FILTER (is_model AND is_error) AS prediction_errors,
       100 * prediction_errors / greatest(predictions, 1) AS prediction_error_pct,
       count(*) FILTER (is_summary AND (is_error OR http_status_code = 200)) AS summary_calls,
       count(*) FILTER (is_summary AND is_error) AS summary_errors
FROM served
