"""Derive predicted classes, confidence flags and alerts from the raw model outputs in the score tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.probabilities import (
    COVID_ALERT_THRESHOLD,
    DISEASE_CONFIDENCE_THRESHOLD,
    IMAGE_CONFIDENCE_THRESHOLD,
    TRIAGE_CONFIDENCE_THRESHOLD,
    all_finite,
    differential,
    argmax_class,
    softmax_numerators,
)
from wardline.operators.groups import latest_per_key
from wardline.vocabulary import (
    IMAGE_CLASSES,
    IMAGE_SUFFIXES,
    TRIAGE_CLASSES,
    TRIAGE_SUFFIXES,
)

COMPLETED = "completed"
PENDING = "pending_triage"
FAILED = "prediction_failed"

TRIAGE_PROBABILITY_COLUMNS = tuple(f"p_{suffix}" for suffix in TRIAGE_SUFFIXES)
IMAGE_PROBABILITY_COLUMNS = tuple(f"p_{suffix}" for suffix in IMAGE_SUFFIXES)

# Sort key for a subject's score rows; the row with the highest value is the latest.
SCORE_ORDER = ("ingested_at", "score_id")

_LOGITS = [f"get(logits, {index})" for index in range(len(IMAGE_CLASSES))]
_SOFTMAX_NUMERATOR_COLUMNS = [f"_odds_{suffix}" for suffix in IMAGE_SUFFIXES]


def with_triage_decision(scores: DataFrame) -> DataFrame:
    """Add ``triage_class``, ``confidence`` and ``triage_low_confidence`` to form scores.

    Only completed rows with three finite probabilities are classified. Ties resolve to the more severe class.
    """
    fields = [f"triage_probabilities.{suffix}" for suffix in TRIAGE_SUFFIXES]
    is_valid = (F.col("status") == COMPLETED) & all_finite(fields)
    return scores.withColumns(
        {
            "triage_class": F.when(
                is_valid, argmax_class(dict(zip(TRIAGE_CLASSES, fields)))
            ),
            "confidence": F.when(is_valid, F.greatest(*fields)),
        }
    ).withColumn(
        "triage_low_confidence",
        _is_below(F.col("confidence"), TRIAGE_CONFIDENCE_THRESHOLD),
    )


def with_differential(scores: DataFrame) -> DataFrame:
    """Add ``differential``, its top ``disease`` and ``disease_probability``, and ``disease_low_confidence``."""
    probabilities = F.when(F.col("status") == COMPLETED, F.col("disease_probabilities"))
    top_diagnosis = F.get("differential", 0)
    return scores.withColumn("differential", differential(probabilities)).withColumns(
        {
            "disease": top_diagnosis["label"],
            "disease_probability": top_diagnosis["probability"],
            "disease_low_confidence": _is_below(
                top_diagnosis["probability"], DISEASE_CONFIDENCE_THRESHOLD
            ),
        }
    )


def with_image_class(
    df: DataFrame, covid_threshold: float = COVID_ALERT_THRESHOLD
) -> DataFrame:
    """Add ``predicted_class``, ``low_confidence`` and ``triggers_covid_alert`` to rows with image probabilities."""
    columns_by_severity_desc = dict(
        reversed(list(zip(IMAGE_CLASSES, IMAGE_PROBABILITY_COLUMNS)))
    )
    return df.withColumns(
        {
            "predicted_class": argmax_class(columns_by_severity_desc),
            "low_confidence": F.greatest(*IMAGE_PROBABILITY_COLUMNS)
            < IMAGE_CONFIDENCE_THRESHOLD,
            "triggers_covid_alert": F.col("p_covid") > covid_threshold,
        }
    )


def with_image_decision(
    scores: DataFrame, covid_threshold: float = COVID_ALERT_THRESHOLD
) -> DataFrame:
    """Add the softmax of ``logits`` and the columns of ``with_image_class``. All are null for invalid logits."""
    numerators = F.when(has_valid_logits(), F.struct(*softmax_numerators(_LOGITS)))
    # As in ``pushdown_barrier``, the generator blocks predicate pushdown, so a filter on the class does not
    # duplicate the softmax expression a dozen times.
    df = scores.select(
        "*", F.inline(F.array(numerators)).alias(*_SOFTMAX_NUMERATOR_COLUMNS)
    )
    probabilities = {
        name: F.expr(f"{numerator} / ({' + '.join(_SOFTMAX_NUMERATOR_COLUMNS)})")
        for name, numerator in zip(
            IMAGE_PROBABILITY_COLUMNS, _SOFTMAX_NUMERATOR_COLUMNS
        )
    }
    return with_image_class(
        df.withColumns(probabilities).drop(*_SOFTMAX_NUMERATOR_COLUMNS), covid_threshold
    )


def get_classified_image_scores(scores: DataFrame) -> DataFrame:
    """Return the image scores that have valid logits, with the columns of ``with_image_decision``."""
    return with_image_decision(scores.where(has_valid_logits()))


def has_valid_logits() -> Column:
    """Return whether ``logits`` holds one finite number per image class."""
    return (F.size("logits") == len(IMAGE_CLASSES)) & all_finite(_LOGITS)


def get_latest_triage(form_scores: DataFrame) -> DataFrame:
    """Return each patient's latest ``score_id`` and ``triage_class``.

    A newer pending row supersedes an older completed one.
    """
    classified = with_triage_decision(form_scores).select(
        "patient_pseudo_id", *SCORE_ORDER, "triage_class"
    )
    latest = latest_per_key(classified, ["patient_pseudo_id"], SCORE_ORDER)
    return latest.select(
        F.col("patient_pseudo_id").alias("pseudo_id"), "score_id", "triage_class"
    )


def _is_below(probability: Column, threshold: float) -> Column:
    return F.coalesce(probability < threshold, F.lit(False))
