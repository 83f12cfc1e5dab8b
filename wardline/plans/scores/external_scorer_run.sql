WITH folded AS (
    SELECT admission_id, pseudo_id, peso_kg, altura_cm, edad, intensidad_dolor, enfermedades_cronicas AS items,
           lower(regexp_replace(COLUMNS('^(motivo_.*|duracion_.*|.*_subjetiva|tos|contacto_.*)$'),
                                {{_padding}}, '', 'g'))
    FROM admissions JOIN patients ON paciente_pseudo_id = pseudo_id),
listed AS {{_clean_symptoms}},
forms AS {{_clean_conditions}},
tried AS (
    SELECT *, CASE WHEN admission_id = min(admission_id) OVER () THEN 'timeout'
                   WHEN peso_kg NOT BETWEEN 1 AND 500 OR altura_cm NOT BETWEEN 40 AND 250 THEN 'error' END AS failure
    FROM {{_rule_labels}})
SELECT admission_id, pseudo_id, if(failure IS NULL, 'completed', 'pending_triage') AS status, failure,
       if(failure IS NULL, triage_class, NULL) AS triage_class, if(failure IS NULL, disease, NULL) AS disease
FROM tried
