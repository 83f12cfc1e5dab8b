WITH forms AS (
    SELECT coalesce(triage_version, 'unknown') AS triage_version, triage_class AS predicted, low_confidence,
           unnest(ficha_snapshot), ficha_snapshot.enfermedades_cronicas AS conditions
    FROM form_scores JOIN {{triage_decisions}} USING (score_id)
    WHERE triage_class IS NOT NULL AND ficha_snapshot IS NOT NULL),
judged AS (
    SELECT *, list_position(['Alta', 'Media', 'Baja'], predicted) AS given,
           list_position(['Alta', 'Media', 'Baja'], triage_class) AS due,
           [name FOR name IN [
               if(edad >= 65, 'elderly', NULL), if(embarazo = 'si', 'pregnant', NULL),
               if(list_has_any(conditions, ['diabetes', 'hipertension', 'asma_epoc', 'cardiopatia', 'inmunosupresion']),
                  'chronic', NULL)
           ] IF name IS NOT NULL] AS risks
    FROM {{_rule_labels}}),
grouped AS (SELECT *, unnest(['all'] || if(risks = [], ['other'], risks)) AS patient_group FROM judged)
SELECT triage_version, patient_group, count(*) AS predictions, count(*) FILTER (given > due) AS under_triaged,
       count(*) FILTER (given < due) AS over_triaged, count(*) FILTER (due = 1) AS rule_alta,
       count(*) FILTER (due = 1 AND given > 1) AS missed_alta,
       count(*) FILTER (due = 1 AND given > 1 AND NOT low_confidence) AS missed_unflagged,
       under_triaged / predictions AS under_rate, (rule_alta - missed_alta) / nullif(rule_alta, 0) AS recall_alta
FROM grouped GROUP BY triage_version, patient_group
