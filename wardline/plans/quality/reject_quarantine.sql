WITH raw AS (
    SELECT DISTINCT source_file, row_index, json_merge_patch('{}', to_json(struct_pack(
        *COLUMNS(* EXCLUDE (source_file, row_index, run_id, received_at, nombre, dni, email)))))::VARCHAR AS raw_record
    FROM intake_rows)
SELECT source_file, row_index, 'paciente' AS entity, raw_record, reasons[1] AS reject_reason,
       reasons AS reject_reasons, 'error' AS severity, run_id AS correlation_id, received_at AS ingested_at,
       'pipeline:' || run_id AS processed_by
FROM {{_checked_rows}} JOIN raw USING (source_file, row_index) WHERE NOT is_valid
