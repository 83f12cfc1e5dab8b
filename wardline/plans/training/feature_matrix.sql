SELECT form_id,
       coalesce(COLUMNS('^(edad|peso_kg|altura_cm|intensidad_dolor|hora_envio)$'),
                median(COLUMNS('^(edad|peso_kg|altura_cm|intensidad_dolor|hora_envio)$')) OVER ())::DOUBLE,
       (dense_rank() OVER (ORDER BY
            COLUMNS('^(sexo|fumador|embarazo|motivo_.*|duracion_.*|.*_subjetiva|tos|contacto_.*)$')) - 1)::INT,
       list_contains(items, 'diabetes') AS has_diabetes, list_contains(items, 'hipertension') AS has_hipertension,
       list_contains(items, 'asma_epoc') AS has_asma_epoc, list_contains(items, 'cardiopatia') AS has_cardiopatia,
       list_contains(items, 'inmunosupresion') AS has_inmunosupresion
FROM (SELECT *, string_split(coalesce(enfermedades_cronicas, ''), '|') AS items FROM labelled_forms)
