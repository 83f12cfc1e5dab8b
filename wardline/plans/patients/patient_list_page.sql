SELECT pseudo_id, position, total, ingested_at, edad, sexo,
       [item FOR item IN enfermedades_cronicas IF item <> ''] AS enfermedades_cronicas, fecha_ingreso, motivo_principal,
       status AS triage_status, triage_class, top_label AS disease_top_label,
       differential[1].probability AS disease_top_probability
FROM {{_listed_patients}}
LEFT JOIN {{_latest_admissions}} USING (pseudo_id) LEFT JOIN {{disease_differentials}} USING (score_id)
WHERE position <= 50
