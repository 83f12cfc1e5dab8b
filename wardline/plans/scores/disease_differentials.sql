WITH entries AS (SELECT score_id, unnest(disease_probabilities) AS entry FROM form_scores WHERE status = 'completed'),
ranked AS (
    SELECT *, row_number() OVER likeliest AS place, first(entry.probability) OVER likeliest AS top
    FROM entries WHERE entry.label IS NOT NULL AND isfinite(entry.probability)
    WINDOW likeliest AS (PARTITION BY score_id ORDER BY entry.probability DESC, entry.label)),
lists AS (
    SELECT score_id, list(entry ORDER BY place) AS kept FROM ranked
    WHERE place = 1 OR place <= 3 AND entry.probability >= 0.70::DOUBLE * top GROUP BY score_id)
SELECT score_id, patient_pseudo_id, coalesce(kept, []) AS differential, kept[1].label AS top_label,
       coalesce(kept[1].probability < 0.4, false) AS low_confidence
FROM form_scores LEFT JOIN lists USING (score_id)
