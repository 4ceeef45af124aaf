-- Unhandled exceptions per method, route and exception class.
WITH failures AS (
    SELECT http_method, http_route,
           [text FOR text IN string_split_regex(
                     (CASE WHEN json_valid(line) THEN line END) ->> 'exception', '[\r\n]')
                 IF regexp_matches(text, '[^\s\v\x{85}\pZ]')][-1] AS last_line
    FROM {{served_requests}} JOIN api_log USING (line_id) WHERE event = 'api_request_failed'
)
SELECT http_method, http_route,
       coalesce(nullif(regexp_replace(string_split(split_part(last_line, ':', 1), '.')[-1],
                                      '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ''), 'unknown')
           AS exception_type,
       count(*) AS exceptions
FROM failures GROUP BY ALL
