SELECT radiograph_id, filepath, uploaded_at, count(DISTINCT model_version) AS other_versions,
       max(ingested_at) AS last_scored_at
FROM radiographs LEFT JOIN radiograph_scores USING (radiograph_id)
GROUP BY ALL HAVING count(*) FILTER (model_version = 'rx-netwide-20260327-3e9b54d8') = 0
