WITH labels AS (
    SELECT 'triage' AS model, ingested_at, triage_class AS label
    FROM form_scores JOIN {{triage_decisions}} USING (score_id)
    UNION ALL
    SELECT 'radiography', ingested_at, predicted_class
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id))
SELECT *, predictions / sum(predictions) OVER (PARTITION BY model, score_date) AS share
FROM (SELECT model, (ingested_at AT TIME ZONE 'UTC')::DATE AS score_date, coalesce(label, 'pending') AS predicted_class,
             count(*) AS predictions
      FROM labels GROUP BY ALL)
