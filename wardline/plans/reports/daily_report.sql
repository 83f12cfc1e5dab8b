WITH facts AS (
    SELECT uploaded_at AS moment, 'image' AS what FROM radiographs
    UNION ALL SELECT ingested_at, 'admission' FROM admissions
    UNION ALL SELECT received_at, 'reject' FROM {{_checked_rows}} WHERE NOT is_valid
    UNION ALL SELECT ingested_at, triage_class FROM form_scores JOIN {{triage_decisions}} USING (score_id)
    UNION ALL SELECT ingested_at, predicted_class FROM radiograph_scores JOIN {{radiograph_decisions}} USING (score_id)
    UNION ALL SELECT first_seen_at, 'alert' FROM {{alert_upsert_stream}})
SELECT (moment AT TIME ZONE 'Europe/Madrid')::DATE AS report_date,
       count(*) FILTER (what = 'image') AS radiographs_ingested,
       count(*) FILTER (what = 'admission') AS clinical_records_ingested,
       count(*) FILTER (what = 'reject') AS rejects_count,
       count(*) FILTER (what = 'Alta') AS triage_alta, count(*) FILTER (what = 'Media') AS triage_media,
       count(*) FILTER (what = 'Baja') AS triage_baja, count(*) FILTER (what = 'Sana') AS image_sana,
       count(*) FILTER (what = 'Neumonía') AS image_neumonia, count(*) FILTER (what = 'COVID-19') AS image_covid,
       count(*) FILTER (what = 'alert') AS alerts_emitted
FROM facts WHERE what IS NOT NULL GROUP BY report_date
