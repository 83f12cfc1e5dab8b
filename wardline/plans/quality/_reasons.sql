-- The reasons of each row of a relation "staged" whose missing cells are null.
WITH cells AS (
    SELECT source_file, row_index, field, cell, try_cast(regexp_extract(cell, {{_number}}, 1) AS DOUBLE) AS number
    FROM staged UNPIVOT INCLUDE NULLS (cell FOR field IN (
        edad, sexo, peso_kg, altura_cm, fumador, embarazo, motivo_principal, duracion_sintomas, intensidad_dolor,
        fiebre_subjetiva, dificultad_respiratoria_subjetiva, tos, contacto_covid_reciente, hora_envio))),
judged AS (
    SELECT *, CASE WHEN cell IS NULL THEN if(required, 'missing_field:' || field, NULL)
                   WHEN codes IS NOT NULL THEN if(list_contains(codes, cell), NULL, field || ':enum')
                   WHEN number IS NULL THEN field || ':type_int'
                   WHEN number < low THEN field || ':min:' || low
                   WHEN number > high THEN field || ':max:' || high END AS reason
    FROM cells JOIN {{_field_rules}} USING (field))
SELECT source_file, row_index,
       coalesce(list(reason ORDER BY cell IS NOT NULL, place) FILTER (reason IS NOT NULL), []) AS reasons
FROM judged GROUP BY ALL
