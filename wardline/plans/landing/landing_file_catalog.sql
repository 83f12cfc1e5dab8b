SELECT file_key, uploaded_at, octet_length(content) AS size_bytes, sha256(content) AS content_hash,
       count(*) OVER (PARTITION BY content) AS copies,
       first(file_key) OVER (PARTITION BY content ORDER BY uploaded_at, file_key) AS first_key,
       first_key <> file_key AS is_duplicate
FROM landing_files
