SELECT run_id, min(source_file) AS file_key, min(received_at) AS started_at, count(*) AS records_in,
       count(*) FILTER (is_valid) AS valid, count(*) FILTER (NOT is_valid) AS rejected,
       valid AS pacientes_insertados, valid AS ingresos_insertados, 0::BIGINT AS triage_completed,
       0::BIGINT AS triage_pending, rejected AS rejects_persisted
FROM {{_checked_rows}} GROUP BY run_id
