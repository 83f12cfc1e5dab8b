-- The rows of a relation "forms", whose list is "conditions", with both rule labels.
WITH worded AS (
    SELECT *, coalesce(edad, 0) AS age, coalesce(intensidad_dolor, 0) AS pain,
           if(motivo_principal IN ('dolor_toracico', 'dificultad_respiratoria', 'fiebre', 'dolor_abdominal',
                                   'traumatismo', 'sintomas_neurologicos'), motivo_principal, 'otro') AS why,
           if(duracion_sintomas IN ('1-3d', '4-7d', '>1sem'), duracion_sintomas, '<24h') AS duration,
           if(fiebre_subjetiva IN ('leve', 'alta'), fiebre_subjetiva, 'no') AS fever,
           if(tos IN ('seca', 'con_flema'), tos, 'no') AS cough,
           dificultad_respiratoria_subjetiva AS breathing, contacto_covid_reciente AS contact
    FROM forms)
SELECT *,
       CASE WHEN why = 'sintomas_neurologicos' AND pain >= 7
              OR why = 'dolor_toracico' AND (age >= 50 OR list_contains(conditions, 'cardiopatia') OR pain >= 8)
              OR why = 'traumatismo' AND pain >= 8
              OR breathing = 'grave'
              OR fever = 'alta' AND (age >= 65 OR list_contains(conditions, 'inmunosupresion')) THEN 'Alta'
            WHEN fever = 'alta' OR breathing IN ('leve', 'moderada') OR pain >= 7
              OR why = 'dolor_abdominal' AND pain >= 6
              OR contact = 'si' AND (fever <> 'no' OR cough <> 'no')
              OR age >= 65 AND (pain > 0 OR fever <> 'no' OR cough <> 'no')
              OR list_has_any(conditions, ['diabetes', 'hipertension', 'asma_epoc', 'cardiopatia', 'inmunosupresion'])
                 AND (pain > 0 OR fever <> 'no') THEN 'Media'
            ELSE 'Baja' END AS triage_class,
       CASE WHEN why = 'dolor_toracico' AND (age >= 50 OR list_contains(conditions, 'cardiopatia') OR pain >= 7)
                THEN 'cardiopatia_aguda_sospecha'
            WHEN why = 'sintomas_neurologicos' THEN if(pain >= 7 OR age >= 65, 'ictus_sospecha', 'cefalea_migrana')
            WHEN why = 'dificultad_respiratoria' AND list_contains(conditions, 'asma_epoc')
                THEN 'asma_epoc_exacerbacion'
            WHEN contact = 'si' AND (fever <> 'no' OR cough <> 'no' OR why = 'dificultad_respiratoria')
                THEN 'covid_sospecha'
            WHEN why IN ('dificultad_respiratoria', 'fiebre') AND fever = 'alta' AND cough = 'con_flema'
                THEN 'neumonia_sospecha'
            WHEN why = 'dolor_abdominal'
                THEN if(pain >= 7 AND duration IN ('<24h', '1-3d'), 'apendicitis_sospecha', 'gastroenteritis')
            WHEN why = 'traumatismo' THEN 'traumatismo'
            WHEN why = 'fiebre' OR why = 'otro' AND cough <> 'no' AND fever <> 'no' THEN 'gripe_resfriado'
            ELSE 'inespecifico' END AS disease
FROM worded
