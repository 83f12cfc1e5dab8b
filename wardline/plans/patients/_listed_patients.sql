-- All patients in list order, with their latest score row.
SELECT patients.*, row_number() OVER (ORDER BY patients.ingested_at DESC, pseudo_id) AS position,
       count(*) OVER () AS total, score_id, status, triage_class
FROM patients LEFT JOIN {{latest_score_stream}} ON patient_pseudo_id = pseudo_id
