SELECT source_file, row_index, if(sexo = 'F', 1, 2) AS rule_number, 'warning' AS severity
FROM {{_checked_rows}}
WHERE is_valid AND (sexo = 'F' AND embarazo IS NULL OR sexo = 'M' AND embarazo = 'si')
