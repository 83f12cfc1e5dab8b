SELECT event_id, ts, level, coalesce(event, 'unknown') AS kind, coalesce(service, 'unknown') AS service,
       coalesce(correlation_id, '-') AS run, coalesce(message, '') AS message, coalesce(payload, '{}') AS payload,
       kind || ':' || run || ':' || level AS dedup_key
FROM system_events WHERE level IN ('warning', 'error')
