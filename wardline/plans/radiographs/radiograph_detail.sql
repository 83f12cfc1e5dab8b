WITH latest AS (
    SELECT radiograph_id, score_id, model_version, predicted_class, p_sana, p_neumonia, p_covid, low_confidence,
           inference_time_ms, source, ingested_at, processed_by
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id, radiograph_id)
    WHERE predicted_class IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY radiograph_id ORDER BY ingested_at DESC, score_id DESC) = 1)
SELECT radiograph_id, filepath, patient_pseudo_id, uploaded_at, octet_length(content) AS size_bytes,
       sha256(content) AS content_hash,
       CASE WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'image/png'
            WHEN hex(content) LIKE 'FFD8%' THEN 'image/jpeg' END AS content_type,
       if(score_id IS NULL, 'pending', 'completed') AS status, latest.* EXCLUDE (radiograph_id)
FROM radiographs LEFT JOIN latest USING (radiograph_id)
