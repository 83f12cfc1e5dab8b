-- The answer to each web form, but for its patient id.
WITH requests AS (
    SELECT DISTINCT correlation_id, received_at,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS form
    FROM web_forms),
texts AS (
    SELECT correlation_id, form ->> 'edad' AS edad, form ->> 'sexo' AS sexo, form ->> 'peso_kg' AS peso_kg,
           form ->> 'altura_cm' AS altura_cm, form ->> 'fumador' AS fumador, form ->> 'embarazo' AS embarazo,
           form ->> 'motivo_principal' AS motivo_principal, form ->> 'duracion_sintomas' AS duracion_sintomas,
           form ->> 'intensidad_dolor' AS intensidad_dolor, form ->> 'fiebre_subjetiva' AS fiebre_subjetiva,
           form ->> 'dificultad_respiratoria_subjetiva' AS dificultad_respiratoria_subjetiva, form ->> 'tos' AS tos,
           form ->> 'contacto_covid_reciente' AS contacto_covid_reciente,
           coalesce(form ->> 'hora_envio', hour(received_at AT TIME ZONE 'UTC')::VARCHAR) AS hora_envio
    FROM requests),
staged AS (
    SELECT correlation_id AS source_file, 0 AS row_index, nullif(COLUMNS(* EXCLUDE (correlation_id)), '') FROM texts),
listed AS (
    SELECT correlation_id, staged.* EXCLUDE (edad, intensidad_dolor, hora_envio),
           try_cast(regexp_extract(COLUMNS('^(edad|intensidad_dolor|hora_envio)$'), {{_number}}, 1) AS INT),
           if(form IS NULL, ['malformed_json'], reasons) AS reasons,
           coalesce(form ->> '$.enfermedades_cronicas[*]', []) AS items
    FROM staged JOIN {{_reasons}} USING (source_file) JOIN requests ON correlation_id = source_file),
forms AS {{_clean_conditions}}
SELECT correlation_id, if(reasons = [], 'completed', 'rejected') AS status, reasons,
       if(reasons = [], hora_envio, NULL) AS hora_envio, if(reasons = [], triage_class, NULL) AS triage_class,
       if(reasons = [], disease, NULL) AS disease
FROM {{_rule_labels}}
