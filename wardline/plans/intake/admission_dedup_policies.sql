SELECT admission_id, paciente_pseudo_id, admission_date, count(*) OVER same_day AS copies,
       row_number() OVER (same_day ORDER BY ingested_at, admission_id) = 1 AS kept_first_wins,
       row_number() OVER (same_day ORDER BY ingested_at DESC, admission_id DESC) = 1 AS kept_last_wins,
       count(*) OVER same_day > 1 AS conflict
FROM (SELECT *, (fecha_ingreso AT TIME ZONE 'UTC')::DATE AS admission_date FROM admissions)
WINDOW same_day AS (PARTITION BY paciente_pseudo_id, admission_date)
