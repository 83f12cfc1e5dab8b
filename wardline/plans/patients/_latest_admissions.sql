SELECT DISTINCT ON (paciente_pseudo_id) paciente_pseudo_id AS pseudo_id, admission_id, fecha_ingreso, motivo_principal
FROM admissions ORDER BY fecha_ingreso DESC, admission_id DESC
