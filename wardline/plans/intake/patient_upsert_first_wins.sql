SELECT * EXCLUDE (created_at), false AS inserted FROM patients
UNION ALL
SELECT pseudo_id, edad, sexo, peso_kg, altura_cm,
       [item FOR item IN string_split(regexp_replace(coalesce(enfermedades_cronicas, ''), {{_padding}}, '', 'g'), '|')
        IF item <> ''],
       fumador, embarazo, source, received_at, processed_by, true
FROM {{_accepted_rows}} ANTI JOIN patients USING (pseudo_id)
WHERE pseudo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pseudo_id ORDER BY received_at, source_file, row_index) = 1
