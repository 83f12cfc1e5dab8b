WITH summaries AS (
    SELECT run_id, generated_at AS ts, event_id, pacientes_insertados AS reported_patients,
           ingresos_insertados AS reported_admissions, try(triage_completed + triage_pending) AS reported_forms
    FROM {{_finished_runs}}
    UNION ALL
    SELECT correlation_id, ts, event_id, 1, 1, if((try_cast(payload AS JSON) ->> 'ml_status') = 'skipped', 0, 1)
    FROM system_events WHERE event = 'pipeline.online.end' AND json_type(try_cast(payload AS JSON)) = 'OBJECT'),
reported AS (
    SELECT * EXCLUDE (ts, event_id) FROM summaries
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, event_id DESC) = 1),
items AS (
    SELECT processed_by[10:] AS run_id, 'patient' AS kind FROM patients WHERE processed_by LIKE 'pipeline:%'
    UNION ALL SELECT processed_by[10:], 'admission' FROM admissions WHERE processed_by LIKE 'pipeline:%'
    UNION ALL SELECT correlation_id, 'form' FROM form_scores GROUP BY correlation_id, patient_pseudo_id, admission_id),
counted AS (
    SELECT run_id, count(*) FILTER (kind = 'patient') AS stored_patients,
           count(*) FILTER (kind = 'admission') AS stored_admissions, count(*) FILTER (kind = 'form') AS stored_forms
    FROM (FROM items UNION ALL SELECT run_id, NULL FROM reported) WHERE run_id <> '-' GROUP BY run_id)
SELECT run_id, reported.* EXCLUDE (run_id), counted.* EXCLUDE (run_id),
       CASE WHEN reported_patients IS NULL OR reported_admissions IS NULL OR reported_forms IS NULL THEN 'unreported'
            WHEN (reported_patients, reported_admissions, reported_forms)
                 = (stored_patients, stored_admissions, stored_forms) THEN 'consistent'
            ELSE 'mismatch' END AS outcome
FROM counted LEFT JOIN reported USING (run_id)
