SELECT patient_pseudo_id, score_id, ingested_at, status, triage_version, triage_class,
       count(*) OVER (PARTITION BY patient_pseudo_id) AS scores_seen
FROM form_scores JOIN {{triage_decisions}} USING (score_id, patient_pseudo_id)
QUALIFY row_number() OVER (PARTITION BY patient_pseudo_id ORDER BY ingested_at DESC, score_id DESC) = 1
