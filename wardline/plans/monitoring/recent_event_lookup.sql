WITH found AS (
    SELECT 'validation' AS lookup, 5 AS wanted, * FROM system_events WHERE event = 'pipeline.validation.done'
    UNION ALL SELECT 'warning', 10, * FROM system_events WHERE level = 'warning')
SELECT lookup, (row_number() OVER (PARTITION BY lookup ORDER BY ts DESC, event_id DESC))::INT AS position, event_id, ts,
       event, level, correlation_id, message
FROM found QUALIFY position <= wanted
