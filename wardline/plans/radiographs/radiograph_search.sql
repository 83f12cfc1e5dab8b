WITH latest AS (
    SELECT DISTINCT ON (radiograph_id) radiograph_id, model_version, p_covid, predicted_class
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id, radiograph_id)
    WHERE predicted_class IS NOT NULL ORDER BY ingested_at DESC, score_id DESC)
SELECT radiograph_id, patient_pseudo_id, uploaded_at, model_version, p_covid,
       row_number() OVER (ORDER BY uploaded_at DESC, radiograph_id) AS position, (position + 49) // 50 AS page
FROM radiographs JOIN latest USING (radiograph_id)
WHERE predicted_class = 'COVID-19'
  AND uploaded_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND uploaded_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
