SELECT event_id, correlation_id, row_number() OVER (run ORDER BY ts, event_id) AS position, ts,
       coalesce(service, '') AS service, coalesce(event, '') AS event, coalesce(level, 'info') AS level,
       coalesce(message, '') AS message, coalesce(payload, '{}') AS payload, count(*) OVER run AS total,
       coalesce(bool_or(event IN ('pipeline.run.end', 'pipeline.online.end', 'pipeline.online.rejected')) OVER run,
                false) AS finished
FROM system_events WHERE correlation_id IS NOT NULL WINDOW run AS (PARTITION BY correlation_id)
