WITH listed AS (
    SELECT DISTINCT source_file, row_index,
           string_split(coalesce(enfermedades_cronicas, ''),
                        if(contains(enfermedades_cronicas, '|'), '|', ',')) AS items
    FROM intake_rows)
SELECT source_file, row_index, conditions FROM {{_clean_conditions}}
