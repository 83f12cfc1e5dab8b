-- What ingesting each file under patients/ reads, accepts and rejects.
WITH staged AS (SELECT * RENAME (file_key AS source_file) FROM {{landing_file_parse}}),
counts AS (
    SELECT source_file AS file_key, count(*) AS records_in, count(*) FILTER (reasons = []) AS valid
    FROM {{_reasons}} GROUP BY ALL)
SELECT file_key, if(reason IS NULL, 'completed', 'failed') AS status, reason, coalesce(records_in, 0) AS records_in,
       coalesce(counts.valid, 0) AS valid, coalesce(counts.records_in - counts.valid, 0) AS rejected
FROM {{_screened_files}} LEFT JOIN counts USING (file_key)
WHERE starts_with(file_key, 'patients/') AND ends_with(file_key, '.csv')
