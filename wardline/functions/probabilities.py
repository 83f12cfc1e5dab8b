"""Column expressions and thresholds for converting raw model outputs into conservative predictions."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.functions.binding import let

# Probabilities within this tolerance of the maximum are tied. Ties resolve to the more severe class.
TIE_TOLERANCE = 1e-9
# A decision is flagged as uncertain when its top probability is below the corresponding threshold.
TRIAGE_CONFIDENCE_THRESHOLD = 0.50
DISEASE_CONFIDENCE_THRESHOLD = 0.40
IMAGE_CONFIDENCE_THRESHOLD = 0.50
# A COVID-19 probability above this raises a clinical alert.
COVID_ALERT_THRESHOLD = 0.80
# A differential diagnosis lists up to three diseases, each with at least this fraction of the top probability.
DIFFERENTIAL_SIZE = 3
DIFFERENTIAL_RATIO = 0.70


def all_finite(expressions: Sequence[str]) -> Column:
    """Check that none of the SQL expressions is null, infinite or NaN. Spark orders NaN above every number."""
    return F.expr(
        " AND ".join(f"abs({expression}) < double('inf')" for expression in expressions)
    )


def argmax_class(
    probabilities: Mapping[str, str],
    tolerance: float = TIE_TOLERANCE,
    max_prob: str | None = None,
) -> Column:
    """Return the first class whose probability (a SQL expression) is within ``tolerance`` of the maximum.

    Spark recomputes the maximum for each class unless ``max_prob`` names a precomputed column.
    """
    max_prob = max_prob or f"greatest({', '.join(probabilities.values())})"
    branches = " ".join(
        f"WHEN {max_prob} - {probability} <= {sql.literal(tolerance)} THEN {sql.literal(label)}"
        for label, probability in probabilities.items()
    )
    return F.expr(f"CASE {branches} END")


def softmax_numerators(logits: Sequence[str]) -> list[Column]:
    """Return the unnormalised softmax terms of the SQL expressions, subtracting the max logit to avoid overflow."""
    return [F.expr(f"exp({logit} - greatest({', '.join(logits)}))") for logit in logits]


def differential(entries: Column, ratio: float = DIFFERENTIAL_RATIO) -> Column:
    """Return the top ``(label, probability)`` entries with at least ``ratio`` times the highest probability.

    Ties are broken by label. Returns an empty array if there are no valid entries.
    """
    valid_entries = F.filter(
        entries,
        lambda entry: entry["label"].isNotNull()
        & (F.abs(entry["probability"]) < math.inf),
    )
    with_sort_key = F.transform(
        valid_entries,
        lambda entry: F.struct(
            (-entry["probability"]).alias("rank"), entry.alias("entry")
        ),
    )
    top_entries = F.slice(F.sort_array(with_sort_key), 1, DIFFERENTIAL_SIZE)["entry"]

    def filter_by_ratio(candidates: Column) -> Column:
        threshold = F.get(candidates, 0)["probability"] * ratio
        return F.filter(
            candidates,
            lambda entry, index: (index == 0) | (entry["probability"] >= threshold),
        )

    # Fast path: a single valid entry skips the array functions, which Spark evaluates in interpreted mode.
    first_entry = F.get(entries, 0)
    is_single_valid = (
        (F.size(entries) == 1)
        & first_entry["label"].isNotNull()
        & (F.abs(first_entry["probability"]) < math.inf)
    )
    return F.when(is_single_valid, entries).otherwise(
        F.coalesce(let(top_entries, filter_by_ratio), F.array())
    )
