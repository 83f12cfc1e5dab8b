WITH confident AS (
    SELECT *, 'covid_high_confidence:' || coalesce(patient_pseudo_id, 'radiograph-' || radiograph_id)
              || strftime(ingested_at AT TIME ZONE 'UTC', ':%Y-%m-%d') AS dedup_key
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id, radiograph_id) WHERE p_covid > 0.8)
SELECT dedup_key, patient_pseudo_id, score_id, radiograph_id, ingested_at AS emitted_at,
       count(*) OVER alert AS predictions, max(p_covid) OVER alert AS max_p_covid, 'clinical' AS severity,
       'new' AS status
FROM confident WINDOW alert AS (PARTITION BY dedup_key)
QUALIFY row_number() OVER (alert ORDER BY ingested_at, score_id) = 1
