-- The critical analysis without its wording.
WITH ratios AS (
    SELECT family, folder,
           if(max(importance) > 0, sum(importance) FILTER (feature = 'hora_envio') / max(importance), 0) AS ratio
    FROM {{_importances}} GROUP BY ALL)
SELECT family, folder, coalesce(metadata ->> 'model_version', 'UNKNOWN') AS model_version, real_class, predicted_class,
       error_count, coalesce(ratio, 0) AS spurious_ratio, spurious_ratio > 0.005::DOUBLE AS spurious_warning
FROM {{_models}} LEFT JOIN (FROM {{_confusions}} WHERE ranking = 1) USING (family, folder)
LEFT JOIN ratios USING (family, folder)
WHERE family <> 'radiography' AND metrics IS NOT NULL AND metadata IS NOT NULL
