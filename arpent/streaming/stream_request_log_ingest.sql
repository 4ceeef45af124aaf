-- Each log line's status and, for requests, its typed fields.
WITH entries AS (
    SELECT line_id, (CASE WHEN json_valid(line) THEN line END)::JSON AS entry FROM api_log
), fields AS (
    SELECT line_id, json_type(entry) AS shape,
           try_cast(regexp_extract(entry ->> 'timestamp',
                                   '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$')
                        .regexp_replace('(:\d\d:[\d.]+)$', '\1Z')
                    AS TIMESTAMPTZ).epoch_us().make_timestamp() AS ts,
           entry ->> 'event' AS event, entry ->> 'http_method' AS http_method,
           entry ->> 'http_route' AS http_route,
           CASE WHEN json_type(entry, 'http_status_code') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(entry ->> 'http_status_code' AS INT) END AS http_status_code,
           CASE WHEN json_type(entry, 'duration_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(entry ->> 'duration_ms' AS DOUBLE) END AS duration_ms,
           entry ->> 'client_ip' AS client_ip
    FROM entries
), judged AS (
    SELECT *, CASE
        WHEN shape IS DISTINCT FROM 'OBJECT' THEN 'rejected'
        WHEN coalesce(event, '') NOT IN ('api_request_completed', 'api_request_failed')
             OR http_route = '/metrics' THEN 'other'
        WHEN ts IS NULL OR http_method IS NULL OR http_route IS NULL OR http_status_code IS NULL
             OR duration_ms IS NULL OR duration_ms < 0 THEN 'rejected'
        ELSE 'request' END AS status
    FROM fields
)
SELECT line_id, status,
       CASE WHEN status = 'request' THEN COLUMNS(* EXCLUDE (line_id, shape, status)) END
FROM judged
