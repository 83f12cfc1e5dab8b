WITH sides AS (
    SELECT 'event' AS side, correlation_id, service, ts, level FROM system_events
    UNION ALL SELECT 'log', correlation_id, service_name, logged_at, level FROM {{log_shipping_stream}})
SELECT correlation_id, count(*) FILTER (side = 'event') AS events, count(*) FILTER (side = 'log') AS log_lines,
       count(*) FILTER (side = 'event' AND level = 'error') AS error_events,
       count(*) FILTER (side = 'log' AND level IN ('ERROR', 'CRITICAL')) AS error_lines,
       list_sort(list_distinct(list(service))) AS services, min(ts) AS first_at, max(ts) AS last_at
FROM sides WHERE correlation_id <> '-' GROUP BY correlation_id
