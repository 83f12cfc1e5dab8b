WITH latest AS (
    SELECT *, count(*) FILTER (status = 'pending_triage') OVER form AS attempts_before
    FROM form_scores WINDOW form AS (PARTITION BY patient_pseudo_id, admission_id, correlation_id)
    QUALIFY row_number() OVER (form ORDER BY ingested_at DESC, score_id DESC) = 1),
forms AS (
    SELECT score_id, patient_pseudo_id, attempts_before, unnest(ficha_snapshot),
           ficha_snapshot.enfermedades_cronicas AS conditions, ficha_snapshot IS NOT NULL AND attempts_before < 3 AS ok
    FROM latest WHERE status = 'pending_triage')
SELECT score_id, patient_pseudo_id, attempts_before,
       if(ok, attempts_before + 1, greatest(attempts_before, 3)) AS attempts,
       if(ok, 'completed', 'prediction_failed') AS status, if(ok, triage_class, NULL) AS triage_class,
       if(ok, disease, NULL) AS disease
FROM {{_rule_labels}}
