SELECT source_file, row_index,
       (SELECT coalesce(max(admission_id), 0) FROM admissions)
           + row_number() OVER (ORDER BY received_at, source_file, row_index) AS admission_id,
       pseudo_id AS paciente_pseudo_id, received_at AS fecha_ingreso, motivo, motivo_principal, duracion_sintomas,
       intensidad_dolor, fiebre_subjetiva, dificultad_respiratoria_subjetiva, tos, contacto_covid_reciente,
       hora_envio, source, processed_by
FROM {{_accepted_rows}} SEMI JOIN patients USING (pseudo_id)
