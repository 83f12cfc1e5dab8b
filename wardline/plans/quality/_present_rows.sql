-- The distinct intake rows with their missing cells as nulls.
SELECT DISTINCT source_file, row_index, run_id, received_at,
       CASE WHEN COLUMNS(* EXCLUDE (source_file, row_index, run_id, received_at)) NOT IN {{_blanks}}
            THEN COLUMNS(* EXCLUDE (source_file, row_index, run_id, received_at)) END
FROM intake_rows
