WITH checked AS (
    SELECT radiograph_id, uploaded_at, octet_length(content) AS size_bytes, sha256(content) AS hash_sha256,
           [reason FOR reason IN [
               if(regexp_matches(filepath, '(?i)[^/]\.(jpg|jpeg|png)$'), NULL, 'filename:pattern'),
               CASE WHEN size_bytes < 1 THEN 'size_bytes:min:1'
                    WHEN size_bytes > 10485760 THEN 'size_bytes:max:10485760' END
           ] IF reason IS NOT NULL] AS broken,
           hex(content) LIKE '89504E470D0A1A0A%0000000049454E44AE426082' OR hex(content) LIKE 'FFD8%FFD9' AS whole
    FROM radiographs),
compared AS (
    SELECT *, broken = [] AND whole AS sound,
           first(radiograph_id) OVER (PARTITION BY hash_sha256, sound ORDER BY uploaded_at, radiograph_id) AS winner
    FROM checked)
SELECT radiograph_id, size_bytes, hash_sha256,
       CASE WHEN broken <> [] THEN broken WHEN NOT whole THEN ['corrupt']
            WHEN winner <> radiograph_id THEN ['duplicate_key:hash_sha256'] ELSE [] END AS reasons,
       if(sound, nullif(winner, radiograph_id), NULL) AS duplicate_of, reasons = [] AS stored
FROM compared
