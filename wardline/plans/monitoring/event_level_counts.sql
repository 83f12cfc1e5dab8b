SELECT *, (sum(events) OVER (PARTITION BY level))::BIGINT AS level_total, events / level_total AS share
FROM (SELECT coalesce(level, 'info') AS level, coalesce(service, 'unknown') AS service, count(*) AS events
      FROM system_events GROUP BY ALL)
