-- Share of server errors per sliding five minutes.
SELECT window_end, count(*) AS requests, count(*) FILTER (is_error) AS errors,
       100 * errors / requests AS error_pct, 20 * errors > requests AS breach
FROM {{windowed_requests}} WHERE scope = 'api' GROUP BY window_end
