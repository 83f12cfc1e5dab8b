WITH checks AS (
    SELECT event_id, ts, body ->> 'target' AS target, (body ->> 'healthy') = 'true' AS healthy
    FROM (SELECT *, try_cast(payload AS JSON) AS body FROM system_events WHERE event = 'health.check')
    WHERE json_type(body, '$.target') = 'VARCHAR' AND json_type(body, '$.healthy') = 'BOOLEAN'),
streaks AS (
    SELECT *, lead(ts) OVER in_order AS next_at,
           row_number() OVER in_order - row_number() OVER (PARTITION BY target, healthy ORDER BY ts, event_id) AS streak
    FROM checks WINDOW in_order AS (PARTITION BY target ORDER BY ts, event_id))
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, target, min(ts) AS started_at,
       max(ts) AS last_failed_at,
       last(next_at ORDER BY ts, event_id) AS recovered_at, count(*) AS failed_checks
FROM streaks WHERE NOT healthy GROUP BY target, streak HAVING epoch_us(max(ts)) - epoch_us(min(ts)) > 300000000
