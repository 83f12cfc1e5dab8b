WITH judged AS (
    SELECT model_version, class_target, last([p_sana, p_neumonia, p_covid] ORDER BY ingested_at, score_id) AS shares
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id, radiograph_id)
    JOIN {{_labelled_images}} USING (radiograph_id)
    WHERE predicted_class IS NOT NULL GROUP BY radiograph_id, model_version, class_target),
scored AS MATERIALIZED (
    SELECT model_version, label, class_target = label AS positive, round(probability * 1e9) AS step
    FROM (SELECT *, unnest(['Sana', 'Neumonía', 'COVID-19']) AS label, unnest(shares) AS probability FROM judged)),
areas AS (
    SELECT model_version, label, avg((1 + sign(one.step - other.step)) / 2) AS auc
    FROM scored AS one JOIN scored AS other USING (model_version, label)
    WHERE one.positive AND NOT other.positive GROUP BY ALL),
outcomes AS (
    SELECT model_version, label, threshold_pct::INT AS threshold_pct,
           count(*) FILTER (flagged AND positive) AS true_positives,
           count(*) FILTER (flagged AND NOT positive) AS false_positives,
           count(*) FILTER (NOT flagged AND positive) AS false_negatives,
           count(*) FILTER (NOT flagged AND NOT positive) AS true_negatives
    FROM (SELECT *, step > threshold_pct * 1e7 AS flagged
          FROM (SELECT *, unnest(range(1, 100)) AS threshold_pct FROM scored))
    GROUP BY ALL)
SELECT outcomes.*, true_positives / greatest(true_positives + false_negatives, 1) AS recall,
       false_positives / greatest(false_positives + true_negatives, 1) AS false_positive_rate,
       true_positives / greatest(true_positives + false_positives, 1) AS "precision", auc
FROM outcomes LEFT JOIN areas USING (model_version, label)
