WITH cells AS (
    FROM (SELECT 'patients' AS table_name, pseudo_id AS row_key,
                 COLUMNS('^(edad|sexo|peso_kg|altura_cm|fumador|embarazo)$')::VARCHAR FROM patients)
    UNPIVOT (bad_value FOR field IN (COLUMNS(* EXCLUDE (table_name, row_key))))
    UNION ALL BY NAME
    FROM (SELECT 'admissions' AS table_name, admission_id::VARCHAR AS row_key, COLUMNS(*)::VARCHAR FROM admissions)
    UNPIVOT (bad_value FOR field IN (COLUMNS(* EXCLUDE (table_name, row_key)))))
SELECT table_name, row_key, field AS column_name, 'check' AS kind, bad_value
FROM cells JOIN {{_field_rules}} USING (field)
WHERE CASE WHEN codes IS NOT NULL THEN NOT list_contains(codes, bad_value)
           WHEN field IN ('peso_kg', 'altura_cm') THEN try_cast(bad_value AS INT) <= 0
           ELSE try_cast(bad_value AS INT) NOT BETWEEN low AND high END
UNION ALL
SELECT 'admissions', admission_id::VARCHAR, 'paciente_pseudo_id', 'foreign_key', paciente_pseudo_id
FROM admissions ANTI JOIN patients ON paciente_pseudo_id = pseudo_id
