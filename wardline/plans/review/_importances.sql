WITH entries AS (
    SELECT family, folder, unnest(names) AS feature, generate_subscripts(names, 1) AS place,
           try_cast(unnest(metrics -> '$.feature_importance_permutation.*')::VARCHAR AS DOUBLE) AS importance
    FROM (SELECT *, json_keys(metrics, '$.feature_importance_permutation') AS names FROM {{_models}})
    WHERE family <> 'radiography')
SELECT family, folder,
       (row_number() OVER (PARTITION BY family, folder ORDER BY importance DESC, place))::INT AS ranking,
       feature, importance
FROM entries WHERE importance IS NOT NULL
