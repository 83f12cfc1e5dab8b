SELECT table_name, row_id, if(year(utc) < 1900, 'too_old', 'future') AS reason,
       strftime(utc, '%Y-%m-%d %H:%M:%S') AS time_text
FROM (SELECT 'admissions' AS table_name, admission_id AS row_id, fecha_ingreso AT TIME ZONE 'UTC' AS utc FROM admissions
      UNION ALL SELECT 'system_events', event_id, ts AT TIME ZONE 'UTC' FROM system_events
      UNION ALL SELECT 'radiographs', radiograph_id, uploaded_at AT TIME ZONE 'UTC' FROM radiographs)
WHERE utc NOT BETWEEN TIMESTAMP '1900-01-01' AND TIMESTAMP '2026-05-02'
