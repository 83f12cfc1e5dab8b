-- The off-diagonal cells of each model's matrix, ranked.
WITH matrices AS (
    SELECT family, folder, json_type(metrics, '$.confusion_matrix') = 'ARRAY' AS bare,
           if(bare, ['Sana', 'Neumonía', 'COVID-19'], metrics ->> '$.confusion_matrix.labels[*]') AS labels,
           try_cast(metrics -> if(bare, '$.confusion_matrix', '$.confusion_matrix.values') AS BIGINT[][]) AS matrix
    FROM {{_models}}),
lines AS (SELECT *, unnest(matrix) AS line, generate_subscripts(matrix, 1) AS i FROM matrices),
cells AS (SELECT *, unnest(line) AS error_count, generate_subscripts(line, 1) AS j FROM lines)
SELECT family, folder,
       (row_number() OVER (PARTITION BY family, folder ORDER BY error_count DESC, i, j))::INT AS ranking,
       labels[i] AS real_class, labels[j] AS predicted_class, error_count
FROM cells WHERE i <> j
