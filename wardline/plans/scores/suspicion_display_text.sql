WITH names (top_label, name) AS (VALUES
    ('gripe_resfriado', 'Gripe / resfriado'), ('neumonia_sospecha', 'Sospecha de neumonía'),
    ('covid_sospecha', 'Sospecha de COVID-19'), ('asma_epoc_exacerbacion', 'Exacerbación asma/EPOC'),
    ('cardiopatia_aguda_sospecha', 'Sospecha cardiopatía aguda'), ('gastroenteritis', 'Gastroenteritis'),
    ('apendicitis_sospecha', 'Sospecha de apendicitis'), ('traumatismo', 'Traumatismo'),
    ('cefalea_migrana', 'Cefalea / migraña'), ('ictus_sospecha', 'Sospecha de ictus'),
    ('inespecifico', 'Cuadro inespecífico'))
SELECT score_id,
       CASE len(differential) WHEN 1 THEN 'Sospecha' WHEN 2 THEN 'Sospecha — diagnóstico diferencial'
                              WHEN 3 THEN 'Diagnóstico diferencial' END AS title,
       coalesce(coalesce(name, replace(upper(top_label[1]) || lower(top_label[2:]), '_', ' '))
                || ' (' || round_even(100 * differential[1].probability, 0)::BIGINT || '%)', '—') AS cell,
       strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS scored_at
FROM form_scores JOIN {{disease_differentials}} USING (score_id) LEFT JOIN names USING (top_label)
