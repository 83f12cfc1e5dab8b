WITH counts AS (
    SELECT 'target' AS label_column, target AS label, count(*) AS forms FROM labelled_forms GROUP BY target
    UNION ALL SELECT 'disease_target', disease_target, count(*) FROM labelled_forms GROUP BY disease_target),
shares AS (
    SELECT *, forms / sum(forms) OVER classes AS share,
           sum(forms) OVER classes / (forms * count(*) OVER classes) AS weight,
           share < if(label_column = 'target', 0.10, 0.005) AS too_rare
    FROM counts WINDOW classes AS (PARTITION BY label_column))
SELECT *, NOT bool_or(too_rare) OVER (PARTITION BY label_column) AS balanced FROM shares
