SELECT container, logstream, logged_at, line, count(*) AS times_collected,
       try_cast(regexp_extract(try_cast(line AS JSON) -> '$.records_in', '^-?[0-9]+$') AS BIGINT) AS records_in,
       try_cast(regexp_extract(try_cast(line AS JSON) -> '$.duration_ms', '^-?[0-9]+$') AS BIGINT) AS duration_ms
FROM container_logs
WHERE compose_project = 'intake' AND compose_service = 'pipeline' AND contains(line, 'pipeline.run.end')
GROUP BY ALL
