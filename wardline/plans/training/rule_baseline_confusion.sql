WITH forms AS (SELECT *, string_split(enfermedades_cronicas, '|') AS conditions FROM labelled_forms),
pairs AS (
    SELECT form_id, unnest(['triage', 'disease']) AS model, unnest([target, disease_target]) AS real_class,
           unnest([triage_class, disease]) AS predicted_class
    FROM {{_rule_labels}}),
models (model, classes) AS (VALUES
    ('triage', ['Alta', 'Media', 'Baja']),
    ('disease', ['gripe_resfriado', 'neumonia_sospecha', 'covid_sospecha', 'asma_epoc_exacerbacion',
                 'cardiopatia_aguda_sospecha', 'gastroenteritis', 'apendicitis_sospecha', 'traumatismo',
                 'cefalea_migrana', 'ictus_sospecha', 'inespecifico'])),
cells AS (
    SELECT model, real_class, unnest(classes) AS predicted_class
    FROM (SELECT *, unnest(classes) AS real_class FROM models)),
counts AS (
    SELECT model, real_class, predicted_class, count(form_id) AS forms
    FROM cells LEFT JOIN pairs USING (model, real_class, predicted_class) GROUP BY ALL)
SELECT *, forms / greatest(sum(forms) OVER (PARTITION BY model, real_class), 1) AS row_share,
       sum(if(real_class = predicted_class, forms, 0)) OVER whole / greatest(sum(forms) OVER whole, 1) AS accuracy
FROM counts WINDOW whole AS (PARTITION BY model)
