-- The rows of a relation "folded", whose codes are trimmed and lower-case, with the symptoms that the models accept.
SELECT * REPLACE (
       CASE WHEN motivo_principal IN ('fiebre', 'traumatismo') THEN motivo_principal
            WHEN motivo_principal IN ('dolor_toracico', 'dolor toracico', 'dolor torácico') THEN 'dolor_toracico'
            WHEN motivo_principal IN ('dolor_abdominal', 'dolor abdominal') THEN 'dolor_abdominal'
            WHEN motivo_principal IN ('dificultad_respiratoria', 'dificultad respiratoria')
                THEN 'dificultad_respiratoria'
            WHEN motivo_principal IN ('sintomas_neurologicos', 'sintomas neurologicos', 'síntomas neurológicos')
                THEN 'sintomas_neurologicos'
            ELSE 'otro' END AS motivo_principal,
       CASE WHEN duracion_sintomas IN ('1-3d', '1-3 días', '1-3 dias') THEN '1-3d'
            WHEN duracion_sintomas IN ('4-7d', '4-7 días', '4-7 dias') THEN '4-7d'
            WHEN duracion_sintomas IN ('>1sem', 'más de 1 semana', 'mas de 1 semana') THEN '>1sem'
            ELSE '<24h' END AS duracion_sintomas,
       least(greatest(coalesce(intensidad_dolor, 0), 0), 10)::INT AS intensidad_dolor,
       if(fiebre_subjetiva IN ('leve', 'alta'), fiebre_subjetiva, 'no') AS fiebre_subjetiva,
       if(dificultad_respiratoria_subjetiva IN ('leve', 'moderada', 'grave'), dificultad_respiratoria_subjetiva, 'no')
           AS dificultad_respiratoria_subjetiva,
       CASE WHEN tos = 'seca' THEN tos WHEN tos IN ('con_flema', 'con flema') THEN 'con_flema' ELSE 'no' END AS tos,
       CASE WHEN contacto_covid_reciente IN ('si', 'sí') THEN 'si' WHEN contacto_covid_reciente = 'no' THEN 'no'
            ELSE 'no_se' END AS contacto_covid_reciente)
FROM folded
