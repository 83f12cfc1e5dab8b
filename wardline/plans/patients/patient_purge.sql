WITH owned AS (
    SELECT pseudo_id, ingested_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' AS requested,
           pseudo_id NOT IN (SELECT paciente_pseudo_id FROM admissions
                             WHERE fecha_ingreso >= TIMESTAMPTZ '2026-02-01 00:00:00+00') AS authorised,
           (SELECT count(*) FROM admissions WHERE paciente_pseudo_id = pseudo_id) AS visits,
           (SELECT count(*) FROM form_scores WHERE patient_pseudo_id = pseudo_id) AS scores,
           (SELECT count(*) FROM radiographs WHERE patient_pseudo_id = pseudo_id) AS images,
           (SELECT count(*) FROM radiograph_scores WHERE patient_pseudo_id = pseudo_id) AS image_scores
    FROM patients),
decided AS (
    SELECT *, CASE WHEN NOT requested THEN 'kept' WHEN visits + images = 0 THEN 'deleted'
                   WHEN authorised THEN 'purged' ELSE 'blocked' END AS outcome,
           (outcome IN ('deleted', 'purged'))::INT AS gone
    FROM owned)
SELECT pseudo_id, outcome, gone * visits AS admissions_removed, gone * scores AS form_scores_removed,
       gone * images AS radiographs_unlinked, gone * image_scores AS radiograph_scores_unlinked,
       (1 - gone) * (1 + visits + scores + images + image_scores) AS rows_left
FROM decided
