SELECT admission_id, pseudo_id, triage_class FROM {{_labelled_visits}}
