WITH entries AS (
    SELECT DISTINCT * EXCLUDE (collected_at), try_cast(line AS JSON) AS body FROM container_logs
    WHERE compose_project = 'intake' AND epoch_us(collected_at) - epoch_us(logged_at) <= 7200000000)
SELECT regexp_replace(container, '^/', '') AS container, compose_service AS service_name, logstream, logged_at, line,
       body ->> '$.level' AS level, body ->> '$.correlation_id' AS correlation_id, body ->> '$.event' AS event,
       try_cast(regexp_extract(body -> '$.duration_ms', '^-?[0-9]+$') AS BIGINT) AS duration_ms
FROM entries
