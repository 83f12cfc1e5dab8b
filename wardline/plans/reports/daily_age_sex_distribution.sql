SELECT *, admissions / sum(admissions) OVER (PARTITION BY report_date) AS share
FROM (SELECT (admissions.ingested_at AT TIME ZONE 'UTC')::DATE AS report_date,
             CASE WHEN edad BETWEEN 0 AND 17 THEN '0-17' WHEN edad BETWEEN 18 AND 39 THEN '18-39'
                  WHEN edad BETWEEN 40 AND 64 THEN '40-64' WHEN edad BETWEEN 65 AND 120 THEN '65-120'
                  ELSE 'unknown' END AS age_band,
             coalesce(sexo, 'unknown') AS sexo, count(*) AS admissions, count(DISTINCT paciente_pseudo_id) AS patients
      FROM admissions LEFT JOIN patients ON paciente_pseudo_id = pseudo_id GROUP BY ALL)
