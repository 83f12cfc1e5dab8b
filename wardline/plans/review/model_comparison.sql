WITH models AS (
    SELECT folder, coalesce(metadata ->> 'version', folder) AS version,
           coalesce(metadata ->> '$.config.backbone', metrics ->> 'backbone', 'unknown') AS backbone,
           try_cast((metrics -> 'accuracy')::VARCHAR AS DOUBLE) AS accuracy,
           try_cast((metrics -> 'f1_macro')::VARCHAR AS DOUBLE) AS f1_macro,
           try_cast((metrics -> 'recall_covid')::VARCHAR AS DOUBLE) AS recall_covid,
           try_cast((metrics -> 'recall_neumonia')::VARCHAR AS DOUBLE) AS recall_neumonia,
           try_cast((metadata -> 'best_val_f1_macro')::VARCHAR AS DOUBLE) AS best_val_f1_macro,
           try_cast((metrics -> 'test_rows')::VARCHAR AS BIGINT) AS test_rows
    FROM {{_models}} WHERE family = 'radiography' AND metrics IS NOT NULL AND metadata IS NOT NULL)
SELECT folder,
       row_number() OVER (ORDER BY f1_macro DESC NULLS LAST, recall_covid DESC NULLS LAST, accuracy DESC NULLS LAST,
                                   folder) AS ranking,
       * EXCLUDE (folder)
FROM models
