SELECT * EXCLUDE (event_id, payload) FROM {{_finished_runs}}
QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY generated_at DESC, event_id DESC) = 1
