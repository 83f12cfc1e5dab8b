WITH checked AS (
    SELECT received_at AS moment, 'pipeline' AS service, 'paciente' AS entity, source_file AS source, reasons
    FROM {{_checked_rows}}
    UNION ALL SELECT uploaded_at, 'pipeline', 'fichero', regexp_replace(file_key, '/?[^/]*$', ''),
                     if(accepted, [], [reason])
    FROM landing_files JOIN {{landing_file_screen}} USING (file_key)
    UNION ALL SELECT uploaded_at, 'pipeline', 'radiografia', regexp_replace(filepath, '/?[^/]*$', ''), reasons
    FROM radiographs JOIN {{radiograph_ingest}} USING (radiograph_id)
    UNION ALL SELECT received_at, 'api', 'paciente', 'formulario_web', reasons
    FROM (SELECT DISTINCT correlation_id, received_at FROM web_forms)
    JOIN {{_web_form_answers}} USING (correlation_id)),
dated AS (
    SELECT *, count(*) OVER (PARTITION BY window_date, service, entity) AS total
    FROM (SELECT *, (moment AT TIME ZONE 'UTC')::DATE AS window_date FROM checked)),
members AS (
    SELECT *, 'total' AS dimension, 'all' AS member FROM dated
    UNION ALL SELECT *, 'source', source FROM dated
    UNION ALL SELECT *, 'rule', unnest(reasons) FROM dated)
SELECT window_date, service, entity, dimension, member, if(dimension = 'rule', max(total), count(*)) AS items,
       count(*) FILTER (reasons <> []) AS rejected, rejected / items AS reject_rate
FROM members GROUP BY window_date, service, entity, dimension, member
