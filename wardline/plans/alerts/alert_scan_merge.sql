SELECT dedup_key, bool_and(scanned) AS inserted, count(*) FILTER (scanned) AS events_scanned,
       events_scanned - inserted::INT AS existing_hits, first(event_id ORDER BY ts, event_id) AS source_event_id,
       first(message ORDER BY ts, event_id) AS message, max(ts) AS last_seen_at,
       last(message ORDER BY ts, event_id) AS last_message
FROM (SELECT *, ts >= TIMESTAMPTZ '2026-04-30 23:50:00+00' AS scanned FROM {{_alerting_events}})
WHERE ts <= TIMESTAMPTZ '2026-05-01 00:00:00+00' GROUP BY dedup_key HAVING bool_or(scanned)
