-- The accepted intake rows with their checked integers and provenance.
SELECT * EXCLUDE (edad, peso_kg, altura_cm, intensidad_dolor, hora_envio),
       try_cast(regexp_extract(COLUMNS('^(edad|peso_kg|altura_cm|intensidad_dolor|hora_envio)$'),
                               {{_number}}, 1) AS INT),
       'csv_batch:' || source_file AS source, 'pipeline:' || run_id AS processed_by
FROM {{_checked_rows}} WHERE is_valid
