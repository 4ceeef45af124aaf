-- Failures of the price model and the text summary per sliding ten minutes.
SELECT scope, window_end, count(*) AS errors, count(*) >= 3 AS breach
FROM {{windowed_requests}} WHERE scope <> 'api' AND is_error GROUP BY scope, window_end
