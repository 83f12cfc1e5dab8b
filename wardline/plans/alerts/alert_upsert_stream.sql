SELECT dedup_key, 'open' AS status, level AS severity, event_id AS source_event_id, kind AS source_event,
       service AS source_service, run AS correlation_id, ts AS first_seen_at, message, payload,
       first(ts) OVER newest AS last_seen_at, first(message) OVER newest AS last_message,
       first(payload) OVER newest AS last_payload
FROM {{_alerting_events}} WINDOW newest AS (PARTITION BY dedup_key ORDER BY ts DESC, event_id DESC)
QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY ts, event_id) = 1
