-- Each upload with its records split into cells, and the reason for which it is refused.
WITH syntax AS (SELECT '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS field),
decoded AS (
    SELECT *, (SELECT field FROM syntax) AS field,
           regexp_replace(try(decode(content)), '^\x{FEFF}', '') || chr(13) || chr(10) AS text
    FROM landing_files),
split AS (
    SELECT *, regexp_full_match(text, '(?:' || field || '(?:,' || field || ')*\n)*') AS quotes_close,
           [regexp_extract_all(',' || record, ',(' || field || ')', 1)
            FOR record IN [regexp_replace(line, '\r?\n$', '')
                           FOR line IN regexp_extract_all(text, field || '(?:,' || field || ')*\n')]
            IF record <> ''] AS quoted
    FROM decoded),
unquoted AS (
    SELECT *, [[replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(cell, '^"(?:[^"]|"")*"', '') FOR cell IN record] FOR record IN quoted] AS records
    FROM split)
SELECT file_key, uploaded_at, sha256(content) AS content_hash, records[1] AS header, records[2:] AS records,
       CASE WHEN NOT ends_with(file_key, '.csv') THEN 'extension'
            WHEN text IS NULL THEN 'encoding'
            WHEN NOT quotes_close OR list_max([len(record) FOR record IN records]) > len(records[1]) THEN 'parser'
            WHEN len(records) = 0 THEN 'read_error' END AS reason
FROM unquoted
