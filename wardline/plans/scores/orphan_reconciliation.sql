SELECT score_id, patient_pseudo_id,
       CASE WHEN pseudo_id IS NOT NULL THEN 'reconciled'
            WHEN form_scores.ingested_at < TIMESTAMPTZ '2026-04-30 00:00:00+00' THEN 'stale'
            ELSE 'waiting' END AS outcome,
       if(pseudo_id IS NULL, reconciliation_status, NULL) AS reconciliation_status,
       if(pseudo_id IS NULL, NULL, TIMESTAMPTZ '2026-05-01 00:00:00+00') AS reconciled_at,
       if(outcome = 'stale', 'orphan_record_stale', NULL) AS alert_type
FROM form_scores LEFT JOIN patients ON patient_pseudo_id = pseudo_id
WHERE form_scores.reconciliation_status = 'awaiting_patient_sync'
