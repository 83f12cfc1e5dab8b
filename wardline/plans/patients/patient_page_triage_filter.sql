SELECT pseudo_id, position, total, edad, score_id, triage_class FROM {{_listed_patients}}
WHERE position BETWEEN 101 AND 200 AND triage_class = 'Alta'
