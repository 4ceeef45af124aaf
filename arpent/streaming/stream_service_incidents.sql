-- The episodes of all alerts; the critical ones up to the end of the log's last minute.
WITH clock AS (SELECT date_trunc('minute', max(ts)) + INTERVAL 1 MINUTE FROM {{served_requests}})
SELECT alert, pending_at, firing_at, resolved_at FROM {{stream_alert_episodes}}
UNION ALL FROM {{availability_episodes}}
