WITH ends AS (
    SELECT event_id, ts, correlation_id, payload, (ts AT TIME ZONE 'UTC')::DATE AS report_date,
           unnest(from_json(try_cast(payload AS JSON), '{"records_in": "JSON", "valid": "JSON", "rejected": "JSON",
               "pacientes_insertados": "JSON", "ingresos_insertados": "JSON", "triage_completed": "JSON",
               "triage_pending": "JSON"}'))
    FROM system_events WHERE event = 'pipeline.run.end' AND json_type(try_cast(payload AS JSON)) = 'OBJECT')
SELECT event_id, payload, report_date, correlation_id AS run_id, ts AS generated_at,
       try_cast(regexp_extract(COLUMNS(* EXCLUDE (event_id, ts, correlation_id, payload, report_date)), '^-?[0-9]+$')
                AS BIGINT)
FROM ends
