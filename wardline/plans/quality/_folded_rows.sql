-- The distinct intake rows with trimmed lower-case codes, and numbers truncated toward zero.
SELECT DISTINCT source_file, row_index, received_at,
       try_cast(regexp_extract(COLUMNS('^(edad|peso_kg|altura_cm|intensidad_dolor|hora_envio)$'),
                               {{_number}}, 1) AS DOUBLE),
       lower(regexp_replace(COLUMNS('^(sexo|fumador|embarazo|motivo_.*|duracion_.*|.*_subjetiva|tos|contacto_.*)$'),
                            {{_padding}}, '', 'g'))
FROM intake_rows
