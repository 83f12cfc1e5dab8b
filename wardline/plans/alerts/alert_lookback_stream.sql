SELECT to_timestamp(step * 30) AS window_start, to_timestamp(step * 30 + 600) AS window_end,
       count(*) FILTER (level = 'warning') AS warnings, count(*) FILTER (level = 'error') AS errors
FROM (SELECT level, floor(epoch_us(ts) / 30000000) - unnest(range(20)) AS step FROM {{_alerting_events}})
GROUP BY step
