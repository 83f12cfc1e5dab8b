WITH forms AS (FROM {{_accepted_rows}} JOIN {{chronic_list_normalize}} USING (source_file, row_index)),
highest AS (
    SELECT coalesce(max(try_cast(pseudo_id[5:] AS BIGINT)), 0) FROM patients
    WHERE regexp_full_match(pseudo_id, 'PAT-[0-9]{1,18}'))
SELECT source_file, row_index,
       printf('PAT-%06d', (FROM highest) + row_number() OVER (ORDER BY received_at, source_file, row_index))
           AS pseudo_id,
       edad, triage_class, disease, source, received_at AS ingested_at, processed_by
FROM {{_rule_labels}}
