SELECT pseudo_id, peso_kg, altura_cm,
       CASE WHEN peso_kg > 0 AND altura_cm > 0
            THEN ((1000000 * peso_kg::HUGEINT // (altura_cm::HUGEINT * altura_cm) + 5) // 10) / 10 END AS imc
FROM patients
