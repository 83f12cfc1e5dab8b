-- The rows of a relation "listed" with the recognised conditions among their "items".
WITH cleaned AS (
    SELECT *, [item FOR item IN [
                   replace(replace(translate(lower(regexp_replace(raw, {{_padding}}, '', 'g')), ' -', '__'),
                                   'hipertensión', 'hipertension'), 'cardiopatía', 'cardiopatia') FOR raw IN items]
               IF item IN ('diabetes', 'hipertension', 'asma_epoc', 'cardiopatia', 'inmunosupresion',
                           'ninguna')] AS known
    FROM listed)
SELECT *, list_filter(known, lambda item, place: list_position(known, item) = place
                             AND (item <> 'ninguna' OR list_unique(known) = 1)) AS conditions
FROM cleaned
