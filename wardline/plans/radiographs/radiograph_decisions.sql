WITH weighed AS (
    SELECT *, CASE WHEN len(logits) = 3 AND isfinite(logits[1]) AND isfinite(logits[2]) AND isfinite(logits[3])
                   THEN [exp(logit - list_max(logits)) FOR logit IN logits] END AS odds
    FROM radiograph_scores),
shares AS (
    SELECT score_id, radiograph_id, odds[1] / list_sum(odds) AS p_sana, odds[2] / list_sum(odds) AS p_neumonia,
           odds[3] / list_sum(odds) AS p_covid, greatest(p_sana, p_neumonia, p_covid) AS top
    FROM weighed)
SELECT * EXCLUDE (top),
       CASE WHEN top - p_covid <= 1e-9 THEN 'COVID-19' WHEN top - p_neumonia <= 1e-9 THEN 'Neumonía'
            WHEN top IS NOT NULL THEN 'Sana' END AS predicted_class,
       top < 0.5 AS low_confidence, p_covid > 0.8 AS triggers_covid_alert
FROM shares
