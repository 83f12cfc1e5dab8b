SELECT file_key, reason IS NULL AS accepted, reason, CASE WHEN reason IS NULL THEN len(records) END AS rows_in_csv
FROM {{_screened_files}}
