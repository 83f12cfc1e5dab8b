WITH spaced AS (
    SELECT event_id, ts, kind AS alert_type, run,
           coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER fault) >= 600000000, true) AS opens,
           coalesce(epoch_us(lead(ts) OVER fault) - epoch_us(ts) >= 600000000, true) AS closes
    FROM {{_alerting_events}} WINDOW fault AS (PARTITION BY kind, run ORDER BY ts, event_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY alert_type, run ORDER BY ts, event_id) AS incident FROM spaced),
placed AS MATERIALIZED (
    SELECT *, first(event_id) OVER so_far AS incident_id, row_number() OVER so_far AS events_so_far
    FROM numbered WINDOW so_far AS (PARTITION BY alert_type, run, incident ORDER BY ts, event_id))
SELECT event_id, if(opens, 'opened', 'reminder') AS kind, incident_id, alert_type, run AS correlation_id,
       ts AS notified_at, events_so_far
FROM placed WHERE event_id IN (SELECT event_id FROM {{alert_window_dedup}})
UNION ALL
SELECT event_id, 'closed', incident_id, alert_type, run, ts + INTERVAL 10 MINUTES, events_so_far
FROM placed WHERE closes AND ts + INTERVAL 10 MINUTES <= TIMESTAMPTZ '2026-05-01 00:00:00+00'
