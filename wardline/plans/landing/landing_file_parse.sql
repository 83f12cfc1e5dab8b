WITH records AS (
    SELECT file_key, generate_subscripts(records, 1) - 1 AS row_index, content_hash, header, unnest(records) AS record
    FROM {{_screened_files}} WHERE reason IS NULL),
cleaned AS (SELECT *, [CASE WHEN cell NOT IN {{_blanks}} THEN cell END FOR cell IN record] AS cells FROM records)
SELECT file_key, row_index, content_hash,
       cells[list_position(header, 'edad')] AS edad,
       cells[list_position(header, 'sexo')] AS sexo,
       cells[list_position(header, 'peso_kg')] AS peso_kg,
       cells[list_position(header, 'altura_cm')] AS altura_cm,
       cells[list_position(header, 'enfermedades_cronicas')] AS enfermedades_cronicas,
       cells[list_position(header, 'fumador')] AS fumador,
       cells[list_position(header, 'embarazo')] AS embarazo,
       cells[list_position(header, 'motivo_principal')] AS motivo_principal,
       cells[list_position(header, 'duracion_sintomas')] AS duracion_sintomas,
       cells[list_position(header, 'intensidad_dolor')] AS intensidad_dolor,
       cells[list_position(header, 'fiebre_subjetiva')] AS fiebre_subjetiva,
       cells[list_position(header, 'dificultad_respiratoria_subjetiva')] AS dificultad_respiratoria_subjetiva,
       cells[list_position(header, 'tos')] AS tos,
       cells[list_position(header, 'contacto_covid_reciente')] AS contacto_covid_reciente,
       cells[list_position(header, 'hora_envio')] AS hora_envio,
       cells[list_position(header, 'motivo')] AS motivo
FROM cleaned
