SELECT source_file, row_index, least(greatest(coalesce(edad, 0), 0), 120)::INT AS edad,
       CASE WHEN sexo IN ('m', 'masculino', 'hombre') THEN 'M' WHEN sexo IN ('f', 'femenino', 'mujer') THEN 'F'
            ELSE 'Otro' END AS sexo,
       try_cast(peso_kg AS INT) AS peso_kg, try_cast(altura_cm AS INT) AS altura_cm,
       CASE WHEN fumador IN ('si', 'sí', 'fumador') THEN 'si'
            WHEN fumador IN ('exfumador', 'ex-fumador', 'ex fumador') THEN 'exfumador' ELSE 'no' END AS fumador,
       CASE WHEN embarazo IN ('si', 'sí') THEN 'si' WHEN embarazo = 'no' THEN 'no' ELSE 'na' END AS embarazo
FROM {{_folded_rows}}
