WITH records AS (
    SELECT 'system_events' AS table_name, ts AT TIME ZONE 'UTC' AS utc, INTERVAL 90 DAYS AS kept_for FROM system_events
    UNION ALL SELECT 'container_logs', logged_at AT TIME ZONE 'UTC', INTERVAL 168 HOURS FROM container_logs)
SELECT table_name, utc::DATE AS record_date, count(*) AS rows_before,
       count(*) FILTER (utc < TIMESTAMP '2026-05-01' - kept_for) AS rows_removed,
       rows_before - rows_removed AS rows_kept
FROM records GROUP BY table_name, record_date
