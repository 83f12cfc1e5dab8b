WITH visits AS (SELECT paciente_pseudo_id AS pseudo_id, count(*) AS visits FROM admissions GROUP BY ALL)
SELECT pseudo_id, edad, sexo, coalesce(visits.visits, 0) AS admissions, admission_id, fecha_ingreso, motivo_principal,
       score_id, status AS triage_status, triage_class, top_label AS disease_top_label
FROM {{_listed_patients}} LEFT JOIN visits USING (pseudo_id)
LEFT JOIN {{_latest_admissions}} USING (pseudo_id) LEFT JOIN {{disease_differentials}} USING (score_id)
