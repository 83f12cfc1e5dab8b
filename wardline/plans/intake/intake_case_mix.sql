SELECT triage_class, disease, count(*) AS forms, count(*) / sum(count(*)) OVER (PARTITION BY triage_class) AS share
FROM {{batch_intake_run}} GROUP BY triage_class, disease
