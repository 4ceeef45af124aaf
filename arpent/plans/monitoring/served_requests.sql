-- The requests in the log.
SELECT *, http_status_code BETWEEN 500 AND 599 AS is_error
FROM {{stream_request_log_ingest}} WHERE status = 'request'
