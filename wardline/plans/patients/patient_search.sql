WITH admitted AS (
    SELECT paciente_pseudo_id AS pseudo_id, max(fecha_ingreso) AS fecha_ingreso FROM admissions
    WHERE fecha_ingreso >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND fecha_ingreso < TIMESTAMPTZ '2026-05-01 00:00:00+00'
    GROUP BY ALL),
matches AS (
    SELECT pseudo_id, edad, fecha_ingreso, row_number() OVER (ORDER BY fecha_ingreso DESC, pseudo_id) AS position
    FROM {{_listed_patients}} JOIN admitted USING (pseudo_id)
    WHERE edad BETWEEN 18 AND 120 AND sexo = 'F' AND triage_class = 'Alta')
SELECT *, (position + 49) // 50 AS page, count(*) OVER () AS total FROM matches
