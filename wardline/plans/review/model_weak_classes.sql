WITH entries AS (
    SELECT family, folder, unnest(names) AS label, generate_subscripts(names, 1) AS place,
           unnest(metrics -> '$.per_class.*') AS scores
    FROM (SELECT *, json_keys(metrics, '$.per_class') AS names FROM {{_models}})),
typed AS (SELECT *, try_cast((scores -> 'f1')::VARCHAR AS DOUBLE) AS f1 FROM entries)
SELECT family, folder, label,
       (row_number() OVER (PARTITION BY family, folder ORDER BY f1 NULLS LAST, place))::INT AS ranking,
       try_cast((scores -> 'precision')::VARCHAR AS DOUBLE) AS "precision",
       try_cast((scores -> 'recall')::VARCHAR AS DOUBLE) AS recall, f1,
       try_cast((scores -> 'support')::VARCHAR AS BIGINT) AS support
FROM typed
