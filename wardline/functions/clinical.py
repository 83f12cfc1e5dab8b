"""Clinical rules that label a form with a triage class and a suspected disease.

Rules are evaluated in order and the first match wins. The predicates only test for known codes, so
a null or unknown value behaves like the form's default without being normalized first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.vocabulary import CODES, CONDITIONS

# The triage protocol, as (triage class, SQL predicate template) pairs.
TRIAGE_RULES = (
    ("Alta", "{reason} = 'sintomas_neurologicos' AND {pain} >= 7"),
    (
        "Alta",
        "{reason} = 'dolor_toracico' AND ({age} >= 50 OR {cardiopatia} OR {pain} >= 8)",
    ),
    ("Alta", "{reason} = 'traumatismo' AND {pain} >= 8"),
    ("Alta", "{breathing} = 'grave'"),
    ("Alta", "{high_fever} AND ({age} >= 65 OR {inmunosupresion})"),
    ("Media", "{high_fever} OR {breathing} IN ('leve', 'moderada') OR {pain} >= 7"),
    ("Media", "{reason} = 'dolor_abdominal' AND {pain} >= 6"),
    ("Media", "{contact} AND ({fever} OR {cough})"),
    ("Media", "{age} >= 65 AND ({pain} > 0 OR {fever} OR {cough})"),
    ("Media", "{chronic} AND ({pain} > 0 OR {fever})"),
)

# (suspected disease, SQL predicate template) pairs.
DISEASE_RULES = (
    (
        "cardiopatia_aguda_sospecha",
        "{reason} = 'dolor_toracico' AND ({age} >= 50 OR {cardiopatia} OR {pain} >= 7)",
    ),
    (
        "ictus_sospecha",
        "{reason} = 'sintomas_neurologicos' AND ({pain} >= 7 OR {age} >= 65)",
    ),
    ("cefalea_migrana", "{reason} = 'sintomas_neurologicos'"),
    ("asma_epoc_exacerbacion", "{reason} = 'dificultad_respiratoria' AND {asma_epoc}"),
    (
        "covid_sospecha",
        "{contact} AND ({fever} OR {cough} OR {reason} = 'dificultad_respiratoria')",
    ),
    (
        "neumonia_sospecha",
        "{reason} IN ('dificultad_respiratoria', 'fiebre') AND {high_fever} AND {phlegm}",
    ),
    (
        "apendicitis_sospecha",
        "{reason} = 'dolor_abdominal' AND {pain} >= 7 AND {recent_onset}",
    ),
    ("gastroenteritis", "{reason} = 'dolor_abdominal'"),
    ("traumatismo", "{reason} = 'traumatismo'"),
    (
        "gripe_resfriado",
        "{reason} = 'fiebre' OR ({other_reason} AND {cough} AND {fever})",
    ),
)


def triage_by_rules(form_column: str | None = None) -> Column:
    """Return the triage class from the ``form_column`` struct, or from top-level columns if it is omitted."""
    return _first_matching_rule(TRIAGE_RULES, "Baja", form_column)


def disease_by_rules(form_column: str | None = None) -> Column:
    """Return the suspected disease from the ``form_column`` struct, or from top-level columns if it is omitted."""
    return _first_matching_rule(DISEASE_RULES, "inespecifico", form_column)


def body_mass_index(weight_kg: str = "peso_kg", height_cm: str = "altura_cm") -> Column:
    """Compute BMI rounded half up to one decimal, or null unless both weight and height are positive.

    Rounding uses integer division, because a floating-point result can fall just short of an exact half.
    """
    weight, height = (
        f"bigint({sql.name(column)})" for column in (weight_kg, height_cm)
    )
    tenths = f"(200000 * {weight} + {height} * {height}) div (2 * {height} * {height})"
    return F.expr(f"CASE WHEN {weight} > 0 AND {height} > 0 THEN ({tenths}) / 10D END")


def _first_matching_rule(
    rules: Sequence[tuple[str, str]], default_label: str, form_column: str | None
) -> Column:
    terms = _rule_term_expressions(f"{sql.name(form_column)}." if form_column else "")
    branches = " ".join(
        f"WHEN {predicate.format(**terms)} THEN '{label}'" for label, predicate in rules
    )
    return F.expr(f"CASE {branches} ELSE '{default_label}' END")


def _rule_term_expressions(prefix: str) -> dict[str, str]:
    """Map each placeholder in the rule templates to its SQL expression."""
    named_reasons = sql.literals(
        code for code in CODES["motivo_principal"] if code != "otro"
    )
    has_condition = {
        condition: f"array_contains({prefix}enfermedades_cronicas, '{condition}')"
        for condition in CONDITIONS
    }
    return has_condition | {
        "chronic": f"({' OR '.join(has_condition.values())})",
        "age": f"{prefix}edad",
        "pain": f"{prefix}intensidad_dolor",
        "reason": f"{prefix}motivo_principal",
        "other_reason": f"({prefix}motivo_principal IN ({named_reasons})) IS NOT TRUE",
        "recent_onset": f"({prefix}duracion_sintomas IN ('4-7d', '>1sem')) IS NOT TRUE",
        "breathing": f"{prefix}dificultad_respiratoria_subjetiva",
        "fever": f"{prefix}fiebre_subjetiva IN ('leve', 'alta')",
        "high_fever": f"{prefix}fiebre_subjetiva = 'alta'",
        "cough": f"{prefix}tos IN ('seca', 'con_flema')",
        "phlegm": f"{prefix}tos = 'con_flema'",
        "contact": f"{prefix}contacto_covid_reciente = 'si'",
    }
