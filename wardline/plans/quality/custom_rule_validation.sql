WITH numbered AS (SELECT *, try_cast(regexp_extract(edad, {{_number}}, 1) AS DOUBLE) AS age FROM {{_present_rows}}),
fields AS (
    SELECT *, [reason FOR reason IN [
        CASE WHEN edad IS NULL THEN 'missing_field:edad' WHEN age IS NULL THEN 'edad:type_int'
             WHEN age < 0 THEN 'edad:min:0' WHEN age > 120 THEN 'edad:max:120' END,
        CASE WHEN peso_kg IS NULL THEN 'peso_kg:missing_value'
             WHEN NOT regexp_matches(peso_kg, {{_number}}) THEN 'peso_kg:type_float' END,
        CASE WHEN NOT regexp_full_match(pseudo_id, '(?i)PAT-[0-9]{6,}') THEN 'pseudo_id:pattern' END
    ] IF reason IS NOT NULL] AS broken
    FROM numbered),
crossed AS (
    SELECT *, if(broken = [] AND sexo = 'M' AND embarazo = 'si',
                 ['cross_field:not (sexo == ''M'' and embarazo == ''si'')'], broken) AS reasons
    FROM fields)
SELECT source_file, row_index, reasons = [] AS is_valid, reasons FROM crossed
