WITH files AS (SELECT string_split(filepath, '/') AS parts, try_cast(content AS JSON) AS body FROM model_files),
folders AS (
    SELECT parts[1] AS family, parts[2] AS folder,
           any_value(body -> if(parts[1] = 'radiography', 'version', 'model_version'))
               FILTER (parts[3] = 'metadata.json') AS stated,
           count(*) FILTER (parts[3] = 'metrics.json' AND json_type(body) = 'OBJECT') > 0 AS has_metrics
    FROM files WHERE len(parts) = 3 AND parts[1] IN ('triage', 'disease', 'radiography') GROUP BY ALL),
mentions AS (
    SELECT family, if(json_type(stated) = 'VARCHAR', stated ->> '$', folder) AS model_version, folder, has_metrics,
           NULL AS used_at
    FROM folders
    UNION ALL SELECT 'triage', triage_version, NULL, NULL, ingested_at FROM form_scores
    UNION ALL SELECT 'disease', disease_version, NULL, NULL, ingested_at FROM form_scores
    UNION ALL SELECT 'radiography', model_version, NULL, NULL, ingested_at FROM radiograph_scores)
SELECT family, model_version, count(*) FILTER (folder <> 'current') > 0 AS saved,
       count(*) FILTER (folder <> 'current' AND has_metrics) > 0 AS evaluated,
       count(*) FILTER (folder = 'current') > 0 AS active, count(used_at) AS predictions,
       min(used_at) AS first_used_at, max(used_at) AS last_used_at
FROM mentions WHERE model_version IS NOT NULL GROUP BY family, model_version HAVING saved OR predictions > 0
