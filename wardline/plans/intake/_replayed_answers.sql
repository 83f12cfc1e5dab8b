-- The outcome of each archived web form after an outage and its replay, but for its patient id.
WITH archived AS (
    SELECT DISTINCT correlation_id, received_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS replayed,
           strftime(received_at AT TIME ZONE 'UTC', 'online/%Y/%m/%d/') || correlation_id || '.json' AS raw_key
    FROM web_forms)
SELECT correlation_id, raw_key, replayed, status, reasons,
       CASE WHEN status = 'rejected' THEN NULL WHEN replayed THEN 'completed' ELSE 'skipped' END AS ml_status,
       if(replayed, triage_class, NULL) AS triage_class, if(replayed, disease, NULL) AS disease
FROM {{_web_form_answers}} JOIN archived USING (correlation_id) WHERE reasons <> ['malformed_json']
