"""A stub external model service for testing failure handling before connecting a real one."""

import sys
import threading
from typing import Any

from wardline.jobs.outside_scorer import ScorerResponse
from wardline.session import pickle_modules_by_value
from wardline.vocabulary import BOUNDS, CONDITIONS, CONDITIONS_FIELD


def unreliable_service(
    form: dict[str, Any], hangs_on: int | None = None
) -> ScorerResponse:
    """Score a form using the clinical rules, with simulated failures.

    Raises ``ValueError`` for an out-of-range weight or height, and blocks forever on admission ID ``hangs_on``.
    """
    if hangs_on is not None and form["admission_id"] == hangs_on:
        threading.Event().wait()
    for field in ("peso_kg", "altura_cm"):
        low, high = BOUNDS[field]
        if form[field] is not None and not low <= form[field] <= high:
            raise ValueError(f"{field} is implausible")
    return _score_by_clinical_rules(form)


def _score_by_clinical_rules(form: dict[str, Any]) -> ScorerResponse:
    """Apply the ``functions.clinical`` rules to one normalised form outside Spark, using the first matching rule."""
    age = form["edad"]
    pain = form["intensidad_dolor"]
    reason = form["motivo_principal"]
    conditions = form[CONDITIONS_FIELD]
    fever = form["fiebre_subjetiva"] != "no"
    high_fever = form["fiebre_subjetiva"] == "alta"
    cough = form["tos"] != "no"
    breathing_difficulty = form["dificultad_respiratoria_subjetiva"]
    covid_contact = form["contacto_covid_reciente"] == "si"
    chest_pain = reason == "dolor_toracico"
    neuro_symptoms = reason == "sintomas_neurologicos"
    abdominal_pain = reason == "dolor_abdominal"
    respiratory_complaint = reason == "dificultad_respiratoria"
    cardiac_risk = age >= 50 or "cardiopatia" in conditions
    triage_rules = [
        ("Alta", neuro_symptoms and pain >= 7),
        ("Alta", chest_pain and (cardiac_risk or pain >= 8)),
        ("Alta", reason == "traumatismo" and pain >= 8),
        ("Alta", breathing_difficulty == "grave"),
        ("Alta", high_fever and (age >= 65 or "inmunosupresion" in conditions)),
        (
            "Media",
            high_fever
            or breathing_difficulty != "no"
            or pain >= (6 if abdominal_pain else 7),
        ),
        ("Media", (covid_contact or age >= 65) and (fever or cough)),
        (
            "Media",
            (age >= 65 or not set(conditions).isdisjoint(CONDITIONS))
            and (pain > 0 or fever),
        ),
        ("Baja", True),
    ]
    disease_rules = [
        ("cardiopatia_aguda_sospecha", chest_pain and (cardiac_risk or pain >= 7)),
        ("ictus_sospecha", neuro_symptoms and (pain >= 7 or age >= 65)),
        ("cefalea_migrana", neuro_symptoms),
        ("asma_epoc_exacerbacion", respiratory_complaint and "asma_epoc" in conditions),
        ("covid_sospecha", covid_contact and (fever or cough or respiratory_complaint)),
        (
            "neumonia_sospecha",
            (respiratory_complaint or reason == "fiebre")
            and high_fever
            and form["tos"] == "con_flema",
        ),
        (
            "apendicitis_sospecha",
            abdominal_pain
            and pain >= 7
            and form["duracion_sintomas"] in ("<24h", "1-3d"),
        ),
        ("gastroenteritis", abdominal_pain),
        ("traumatismo", reason == "traumatismo"),
        (
            "gripe_resfriado",
            reason == "fiebre" or (reason == "otro" and cough and fever),
        ),
        ("inespecifico", True),
    ]
    return next(label for label, matches in triage_rules if matches), next(
        label for label, matches in disease_rules if matches
    )


pickle_modules_by_value(sys.modules[__name__])
