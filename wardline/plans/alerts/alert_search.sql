SELECT dedup_key, source_event, first_seen_at, last_seen_at,
       row_number() OVER (ORDER BY last_seen_at DESC, dedup_key) AS position, (position + 49) // 50 AS page,
       count(*) OVER () AS total
FROM {{alert_upsert_stream}} WHERE severity = 'error'
