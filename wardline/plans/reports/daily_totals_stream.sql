SELECT report_date, count(*) AS runs,
       coalesce(sum(COLUMNS(* EXCLUDE (payload, report_date, run_id, generated_at))), 0)::BIGINT
FROM (SELECT DISTINCT * EXCLUDE (event_id) FROM {{_finished_runs}}) GROUP BY report_date
