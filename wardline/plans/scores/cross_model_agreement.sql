WITH urgencies AS (
    SELECT patient_pseudo_id, last(triage_class ORDER BY ingested_at, score_id) AS triage_class
    FROM form_scores JOIN {{triage_decisions}} USING (score_id, patient_pseudo_id)
    WHERE confidence IS NOT NULL GROUP BY ALL),
severities AS (
    SELECT patient_pseudo_id, last(predicted_class ORDER BY ingested_at, score_id) AS image_class
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id)
    WHERE predicted_class IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT ['Alta', 'Media', 'Baja'][cell // 3 + 1] AS triage_class,
           ['COVID-19', 'Neumonía', 'Sana'][cell % 3 + 1] AS image_class, cell % 4 = 0 AS agrees
    FROM range(9) AS cells (cell)),
counts AS (
    SELECT triage_class, image_class, count(patient_pseudo_id) AS patients, agrees
    FROM cells LEFT JOIN (FROM urgencies JOIN severities USING (patient_pseudo_id)) USING (triage_class, image_class)
    GROUP BY ALL)
SELECT *, sum(if(agrees, patients, 0)) OVER () / nullif(sum(patients) OVER (), 0) AS agreement FROM counts
