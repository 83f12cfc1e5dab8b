WITH placed_visits AS (
    SELECT *,
           row_number() OVER (PARTITION BY paciente_pseudo_id ORDER BY fecha_ingreso DESC, admission_id DESC) AS place
    FROM admissions),
visits AS (
    SELECT paciente_pseudo_id AS pseudo_id, (place + 999) // 1000 AS volume,
           list(struct_pack(fecha_ingreso, admission_id, motivo_principal, duracion_sintomas, intensidad_dolor,
                            fiebre_subjetiva, dificultad_respiratoria_subjetiva, tos, contacto_covid_reciente,
                            hora_envio, source) ORDER BY place) AS visit_list
    FROM placed_visits GROUP BY ALL),
placed_images AS (
    SELECT *, row_number() OVER (PARTITION BY patient_pseudo_id ORDER BY uploaded_at DESC, radiograph_id DESC) AS place
    FROM radiographs),
images AS (
    SELECT patient_pseudo_id AS pseudo_id, (place + 999) // 1000 AS volume,
           list(struct_pack(uploaded_at, radiograph_id, filepath) ORDER BY place) AS image_list
    FROM placed_images GROUP BY ALL),
volumes AS (
    SELECT pseudo_id, volume, coalesce(visit_list, []) AS visit_list, coalesce(image_list, []) AS image_list
    FROM (SELECT pseudo_id, 1 AS volume FROM patients)
    FULL JOIN visits USING (pseudo_id, volume) FULL JOIN images USING (pseudo_id, volume))
SELECT pseudo_id, volume::INT AS volume, edad, sexo, peso_kg, altura_cm, enfermedades_cronicas, fumador, embarazo,
       listed.source, listed.ingested_at, created_at,
       (sum(len(visit_list)) OVER record)::BIGINT AS admissions_total, visit_list AS admissions,
       (sum(len(image_list)) OVER record)::BIGINT AS radiographs_total, image_list AS radiographs,
       listed.status, listed.triage_class, triage_probabilities, triage_version,
       triage.low_confidence AS triage_low_confidence, coalesce(differential, []) AS differential, disease_version,
       disease.low_confidence AS disease_low_confidence
FROM {{_listed_patients}} listed JOIN volumes USING (pseudo_id) LEFT JOIN form_scores USING (score_id)
LEFT JOIN {{triage_decisions}} triage USING (score_id) LEFT JOIN {{disease_differentials}} disease USING (score_id)
WINDOW record AS (PARTITION BY pseudo_id)
