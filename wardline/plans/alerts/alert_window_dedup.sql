WITH RECURSIVE instants AS MATERIALIZED (
    SELECT kind, run, ts, epoch_us(ts) AS micros, min(event_id) AS event_id, count(*) AS events
    FROM {{_alerting_events}} GROUP BY ALL),
links AS MATERIALIZED (
    SELECT this.kind, this.run, this.micros, later.micros AS next
    FROM instants AS this
    ASOF JOIN instants AS later ON this.kind = later.kind AND this.run = later.run
                               AND this.micros + 600000000 <= later.micros),
emitted AS (
    SELECT kind, run, min(micros) AS micros FROM instants GROUP BY ALL
    UNION ALL
    SELECT kind, run, next FROM emitted JOIN links USING (kind, run, micros))
SELECT arg_min(event_id, ts) AS event_id, instants.kind AS alert_type, instants.run AS correlation_id,
       min(ts) AS emitted_at, max(ts) AS last_seen_at, sum(events)::BIGINT - 1 AS suppressed
FROM instants ASOF JOIN emitted USING (kind, run, micros) GROUP BY instants.kind, instants.run, emitted.micros
