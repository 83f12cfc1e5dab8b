WITH forms AS (SELECT DISTINCT correlation_id, try_cast(body AS JSON) AS form FROM web_forms),
labels (field, codes) AS (VALUES
    ('sexo', MAP {'Masculino': 'M', 'Femenino': 'F'}),
    ('fumador', MAP {'No': 'no', 'Sí': 'si', 'Ex-fumador': 'exfumador'}),
    ('embarazo', MAP {'Sí': 'si', 'No': 'no', 'No aplica': 'na'}),
    ('motivo_principal', MAP {'Dolor torácico': 'dolor_toracico', 'Dificultad respiratoria': 'dificultad_respiratoria',
                              'Fiebre': 'fiebre', 'Dolor abdominal': 'dolor_abdominal', 'Traumatismo': 'traumatismo',
                              'Síntomas neurológicos': 'sintomas_neurologicos', 'Otro': 'otro'}),
    ('duracion_sintomas', MAP {'Menos de 24 h': '<24h', '1–3 días': '1-3d', '4–7 días': '4-7d',
                               'Más de 1 semana': '>1sem'}),
    ('fiebre_subjetiva', MAP {'No': 'no', 'Leve': 'leve', 'Alta': 'alta'}),
    ('dificultad_respiratoria_subjetiva', MAP {'Ninguna': 'no', 'Leve': 'leve', 'Moderada': 'moderada',
                                               'Grave': 'grave'}),
    ('tos', MAP {'No': 'no', 'Seca': 'seca', 'Con flema': 'con_flema'}),
    ('contacto_covid_reciente', MAP {'Sí': 'si', 'No': 'no', 'No lo sé': 'no_se'})),
cells AS (
    SELECT *, unnest((SELECT list(field) FROM labels)) AS field FROM forms WHERE json_type(form) = 'OBJECT'),
decoded AS (
    SELECT correlation_id, any_value(form) AS form, count(codes[form ->> field])::INT AS labels_decoded,
           map_from_entries(list((field, coalesce(codes[form ->> field], form ->> field)))) AS code
    FROM cells JOIN labels USING (field) GROUP BY correlation_id)
SELECT correlation_id, code['sexo'] AS sexo, code['fumador'] AS fumador, code['embarazo'] AS embarazo,
       code['motivo_principal'] AS motivo_principal, code['duracion_sintomas'] AS duracion_sintomas,
       code['fiebre_subjetiva'] AS fiebre_subjetiva,
       code['dificultad_respiratoria_subjetiva'] AS dificultad_respiratoria_subjetiva, code['tos'] AS tos,
       code['contacto_covid_reciente'] AS contacto_covid_reciente,
       nullif(try_cast((form -> 'peso_kg')::VARCHAR AS DOUBLE), 0) AS peso_kg,
       nullif(try_cast((form -> 'altura_cm')::VARCHAR AS DOUBLE), 0) AS altura_cm, labels_decoded
FROM decoded
