WITH forms AS (
    SELECT *, enfermedades_cronicas AS conditions FROM admissions JOIN patients ON paciente_pseudo_id = pseudo_id)
SELECT admission_id, pseudo_id, conditions, triage_class, disease FROM {{_rule_labels}}
