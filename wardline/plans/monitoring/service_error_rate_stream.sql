WITH collected AS (
    SELECT container, compose_service, logstream, logged_at, line, min(collected_at) AS collected_at
    FROM container_logs WHERE compose_project = 'intake' GROUP BY ALL),
judged AS (
    SELECT date_trunc('hour', logged_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
           coalesce(compose_service, 'unknown') AS service_name,
           epoch_us(collected_at) - epoch_us(logged_at) BETWEEN 0 AND 7200000000 AS punctual,
           coalesce((try_cast(line AS JSON) ->> '$.level') IN ('ERROR', 'CRITICAL'), false) AS is_error
    FROM collected)
SELECT window_start, service_name, count(*) FILTER (punctual) AS lines,
       count(*) FILTER (punctual AND is_error) AS errors, count(*) FILTER (NOT punctual) AS correction_lines,
       count(*) FILTER (NOT punctual AND is_error) AS correction_errors,
       count(*) FILTER (is_error) / count(*) AS error_rate
FROM judged GROUP BY ALL
