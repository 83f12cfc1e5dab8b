WITH counts AS (
    SELECT class_target, count(radiograph_id) AS available, least(available, 1000) AS used,
           round(used * 0.15)::BIGINT AS held_out
    FROM (SELECT unnest(['Sana', 'Neumonía', 'COVID-19']) AS class_target)
    LEFT JOIN {{_labelled_images}} USING (class_target) GROUP BY class_target)
SELECT class_target, available, used, used - 2 * held_out AS train_rows, held_out AS val_rows, held_out AS test_rows
FROM counts
