WITH handled AS (
    SELECT 'batch' AS channel, is_valid FROM {{_checked_rows}}
    UNION ALL SELECT 'online', status = 'completed' FROM {{_web_form_answers}}),
totals AS (
    SELECT channel, count(*) AS records_in, count(*) FILTER (is_valid) AS accepted FROM handled GROUP BY channel)
SELECT channel, if(channel = 'online', (SELECT count(*) FROM web_forms), NULL) AS deliveries, records_in,
       accepted AS valid, records_in - accepted AS rejected, accepted AS pacientes_insertados,
       accepted AS ingresos_insertados, accepted AS triage_completed, 0::BIGINT AS triage_pending,
       records_in - accepted AS rejects_persisted
FROM totals
