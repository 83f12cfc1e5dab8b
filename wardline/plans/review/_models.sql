-- Each model folder with those of its two JSON files that are complete objects, and its history.
WITH files AS (SELECT string_split(filepath, '/') AS parts, content, try_cast(content AS JSON) AS body FROM model_files)
SELECT parts[1] AS family, parts[2] AS folder,
       any_value(body) FILTER (parts[3] = 'metrics.json' AND json_type(body) = 'OBJECT') AS metrics,
       any_value(body) FILTER (parts[3] = 'metadata.json' AND json_type(body) = 'OBJECT') AS metadata,
       any_value(content) FILTER (parts[3] = 'history.csv') AS history
FROM files WHERE len(parts) = 3 AND parts[1] IN ('triage', 'disease', 'radiography') AND parts[2] <> 'current'
GROUP BY ALL
