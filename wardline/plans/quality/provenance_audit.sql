WITH records AS (
    SELECT 'patients' AS table_name, source, ingested_at, processed_by FROM patients
    UNION ALL SELECT 'admissions', source, ingested_at, processed_by FROM admissions
    UNION ALL SELECT 'form_scores', source, ingested_at, processed_by FROM form_scores
    UNION ALL SELECT 'radiograph_scores', source, ingested_at, processed_by FROM radiograph_scores),
gaps AS (
    SELECT table_name, coalesce(replace(source, ' ', ''), '') = '' AS no_source, ingested_at IS NULL AS no_time,
           coalesce(replace(processed_by, ' ', ''), '') = '' AS no_process
    FROM records)
SELECT table_name, count(no_time) AS total_rows, count(*) FILTER (no_source) AS missing_source,
       count(*) FILTER (no_time) AS missing_ingested_at, count(*) FILTER (no_process) AS missing_processed_by,
       count(*) FILTER (no_source OR no_time OR no_process) AS incomplete_rows
FROM (SELECT unnest(['patients', 'admissions', 'form_scores', 'radiograph_scores']) AS table_name)
LEFT JOIN gaps USING (table_name) GROUP BY ALL
