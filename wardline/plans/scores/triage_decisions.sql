WITH shares AS (SELECT *, unnest(triage_probabilities) FROM form_scores),
topped AS (
    SELECT *, CASE WHEN status = 'completed' AND isfinite(alta) AND isfinite(media) AND isfinite(baja)
                   THEN greatest(alta, media, baja) END AS confidence
    FROM shares)
SELECT score_id, patient_pseudo_id,
       CASE WHEN confidence - alta <= 1e-9 THEN 'Alta' WHEN confidence - media <= 1e-9 THEN 'Media'
            WHEN confidence IS NOT NULL THEN 'Baja' END AS triage_class,
       confidence, coalesce(confidence < 0.5, false) AS low_confidence
FROM topped
