SELECT correlation_id,
       CASE WHEN bool_or(event IN ('pipeline.run.end', 'pipeline.online.end', 'pipeline.online.rejected'))
                THEN 'completed'
            WHEN bool_or(level = 'error') THEN 'failed' ELSE 'running' END AS state,
       count(*) AS events, count(*) FILTER (level = 'warning') AS warnings, count(*) FILTER (level = 'error') AS errors,
       min(ts) AS started_at, max(ts) AS last_event_at, last(event ORDER BY ts, event_id) AS last_event
FROM system_events WHERE correlation_id <> '-' GROUP BY correlation_id
