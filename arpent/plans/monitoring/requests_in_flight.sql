-- Requests being served at each five-second tick.
WITH spans AS (
    SELECT http_method, epoch_us(ts) AS ended, ended - round(duration_ms * 1000)::BIGINT AS started
    FROM {{served_requests}}
), ticks AS (
    SELECT *, unnest(generate_series(started // 5000000 - 1, ended // 5000000)) * 5000000 AS micros
    FROM spans
)
SELECT make_timestamp(micros) AS tick, http_method, count(*) AS in_flight
FROM ticks WHERE started <= micros AND micros < ended GROUP BY micros, http_method
