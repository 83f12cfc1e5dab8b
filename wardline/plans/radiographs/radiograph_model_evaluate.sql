WITH judged AS (
    SELECT model_version, class_target, last(predicted_class ORDER BY ingested_at, score_id) AS predicted
    FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id, radiograph_id)
    JOIN {{_labelled_images}} USING (radiograph_id)
    WHERE predicted_class IS NOT NULL GROUP BY radiograph_id, model_version, class_target),
counts AS (
    SELECT model_version, label, count(*) FILTER (class_target = label) AS support,
           count(*) FILTER (class_target = label AND predicted = 'Sana') AS predicted_sana,
           count(*) FILTER (class_target = label AND predicted = 'Neumonía') AS predicted_neumonia,
           count(*) FILTER (class_target = label AND predicted = 'COVID-19') AS predicted_covid,
           count(*) FILTER (class_target = label AND predicted = label) AS correct,
           count(*) FILTER (predicted = label) AS chosen
    FROM (SELECT *, unnest(['Sana', 'Neumonía', 'COVID-19']) AS label FROM judged) GROUP BY ALL),
scores AS (
    SELECT *, correct / greatest(chosen, 1) AS "precision", correct / greatest(support, 1) AS recall,
           if(correct = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
    FROM counts)
SELECT * EXCLUDE (correct, chosen), sum(correct) OVER model / sum(support) OVER model AS accuracy,
       avg(f1) OVER model AS f1_macro
FROM scores WINDOW model AS (PARTITION BY model_version)
