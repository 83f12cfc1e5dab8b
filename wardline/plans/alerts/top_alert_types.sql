WITH alerts AS (
    SELECT first(kind ORDER BY ts, event_id) AS alert_type, level, count(*) AS events, max(ts) AS last_seen_at
    FROM {{_alerting_events}} GROUP BY dedup_key, level)
SELECT alert_type, (row_number() OVER (ORDER BY count(*) DESC, alert_type))::INT AS ranking, count(*) AS alerts,
       count(*) FILTER (level = 'error') AS error_alerts, sum(events)::BIGINT AS events,
       max(last_seen_at) AS last_seen_at
FROM alerts GROUP BY alert_type QUALIFY ranking <= 10
