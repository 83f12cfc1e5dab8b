SELECT content_hash, first(file_key ORDER BY uploaded_at, file_key) AS handled_key,
       if(reason IS NULL, 'staged', 'rejected') AS status, count(*) AS files_seen, count(*) - 1 AS files_skipped,
       max(if(reason IS NULL, len(records), 0)) AS records_staged
FROM {{_screened_files}} WHERE ends_with(file_key, '.csv')
GROUP BY content_hash, reason
