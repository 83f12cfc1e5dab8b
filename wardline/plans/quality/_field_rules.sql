-- The checked form fields in form order.
SELECT * FROM (VALUES
    (1, 'edad', true, 0, 120, NULL),
    (2, 'sexo', true, NULL, NULL, ['M', 'F', 'Otro']),
    (3, 'peso_kg', false, 1, 500, NULL),
    (4, 'altura_cm', false, 40, 250, NULL),
    (5, 'fumador', false, NULL, NULL, ['no', 'si', 'exfumador']),
    (6, 'embarazo', false, NULL, NULL, ['si', 'no', 'na']),
    (7, 'motivo_principal', true, NULL, NULL, ['dolor_toracico', 'dificultad_respiratoria', 'fiebre',
                                               'dolor_abdominal', 'traumatismo', 'sintomas_neurologicos', 'otro']),
    (8, 'duracion_sintomas', true, NULL, NULL, ['<24h', '1-3d', '4-7d', '>1sem']),
    (9, 'intensidad_dolor', true, 0, 10, NULL),
    (10, 'fiebre_subjetiva', false, NULL, NULL, ['no', 'leve', 'alta']),
    (11, 'dificultad_respiratoria_subjetiva', false, NULL, NULL, ['no', 'leve', 'moderada', 'grave']),
    (12, 'tos', false, NULL, NULL, ['no', 'seca', 'con_flema']),
    (13, 'contacto_covid_reciente', false, NULL, NULL, ['si', 'no', 'no_se']),
    (14, 'hora_envio', true, 0, 23, NULL)
) AS rules (place, field, required, low, high, codes)
