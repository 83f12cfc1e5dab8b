SELECT pseudo_id, edad, sexo, enfermedades_cronicas, admission_id, fecha_ingreso AS ultimo_ingreso,
       motivo_principal AS ultimo_motivo
FROM patients LEFT JOIN {{_latest_admissions}} USING (pseudo_id)
