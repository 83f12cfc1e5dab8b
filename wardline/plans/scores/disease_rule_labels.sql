SELECT admission_id, pseudo_id, disease FROM {{_labelled_visits}}
