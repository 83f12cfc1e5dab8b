WITH folded AS {{_folded_rows}}
SELECT source_file, row_index, motivo_principal, duracion_sintomas, intensidad_dolor, fiebre_subjetiva,
       dificultad_respiratoria_subjetiva, tos, contacto_covid_reciente,
       least(greatest(coalesce(hora_envio, hour(received_at AT TIME ZONE 'UTC')), 0), 23)::INT AS hora_envio
FROM {{_clean_symptoms}}
