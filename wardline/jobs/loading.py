"""The two phases of every load: prepare forms without ids, then write them with ids reserved at write time.

The expensive parsing, validation and scoring all happen in the first phase, which does not access the store, so
contention with other writers never causes that work to be repeated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import normalize
from wardline.jobs import records
from wardline.jobs.decisions import COMPLETED
from wardline.jobs.quality import REJECTS_TABLE, to_quarantine_records
from wardline.jobs.scoring import Scorer, score_forms
from wardline.jobs.serials import (
    ADMISSION_IDS,
    PATIENT_IDS,
    SCORE_IDS,
    pseudo_id,
    reserve_ids,
)
from wardline.operators.meter import RowMetrics, build_metrics_row
from wardline.operators.ordering import number_ranges
from wardline.operators.validation import split_valid
from wardline.session import run_concurrently
from wardline.sources.store import Commit
from wardline.sources.tables import ADMISSIONS_TABLE, PATIENTS_TABLE, SCORES_TABLE
from wardline.vocabulary import ARRIVAL_ORDER, ROW_KEY

LOAD_METRICS_TABLE = "load_metrics"

_FIRST_ROW = (
    f"to_json(min_by(struct({', '.join(ROW_KEY)}), struct({', '.join(ARRIVAL_ORDER)})))"
)


@dataclass(frozen=True)
class PreparedForms:
    """Validated forms, with the valid ones ranked by ``place``, and their scores (``None`` if scoring is disabled).

    ``name`` is the row key of the first form, so it is stable across retries even if more forms have arrived since.
    """

    name: str | None
    entity: str
    checked: DataFrame
    tallies: DataFrame
    total: int
    valid: int
    scores: DataFrame | None


@dataclass(frozen=True)
class LoadResult:
    """The rows validated and written by one load, and the ``counts`` observed during the writes."""

    checked: DataFrame
    patients: DataFrame
    admissions: DataFrame
    rejects: DataFrame
    scores: DataFrame | None
    counts: dict[str, int]


def prepare_forms(
    rows: DataFrame,
    validate_rows: Callable[[DataFrame], DataFrame],
    entity: str,
    scorer: Scorer | None,
    by: Sequence[str] = (),
) -> PreparedForms:
    """Validate the forms, count them grouped by the ``by`` columns, and rank (by arrival) and score the valid ones.

    ``validate_rows`` is a row-wise transform applied after the single shuffle into arrival order. It validates, casts
    the fields, and adds ``source``, the ``condition_items`` as submitted and, for rejected rows, ``raw_record``.
    Scoring runs before ids are assigned.
    """
    input_metrics = RowMetrics(first_row=_FIRST_ROW)
    observed = input_metrics.on(validate_rows(rows.repartitionByRange(*ARRIVAL_ORDER)))
    validated, valid_count, group_counts = number_ranges(
        observed, ARRIVAL_ORDER, "place", only="is_valid", by=by
    )
    requests = validated.where("is_valid").select(
        F.col("place").alias("score_id"),
        normalize.build_model_input(F.col("condition_items")).alias("ficha_snapshot"),
        F.col("run_id").alias("correlation_id"),
        *records.provenance_columns(),
        *ROW_KEY,
    )
    scores = None if scorer is None else score_forms(requests, scorer)
    return PreparedForms(
        input_metrics["first_row"],
        entity,
        validated,
        group_counts,
        input_metrics["rows"],
        valid_count,
        scores,
    )


def write_forms(commit: Commit, prepared: PreparedForms) -> LoadResult:
    """Write a new patient, an admission and a score row for each valid form, and quarantine the invalid forms."""
    sequences = [PATIENT_IDS, ADMISSION_IDS] + (
        [] if prepared.scores is None else [SCORE_IDS]
    )
    patient_numbers, admission_ids, *score_ids = reserve_ids(
        commit, prepared.valid, sequences, prepared.name
    )
    accepted, rejected = split_valid(prepared.checked)
    form_rank = F.col("place")
    score_rank = F.col("score_id")
    form_id_columns = {
        "pseudo_id": pseudo_id(patient_numbers.of(form_rank)),
        "admission_id": admission_ids.of(form_rank),
    }
    forms = accepted.withColumns(form_id_columns)
    patient_metrics = RowMetrics()
    admission_metrics = RowMetrics()
    reject_metrics = RowMetrics()
    score_metrics = RowMetrics(completed=f"count_if(status = '{COMPLETED}')")

    def write_scores() -> DataFrame | None:
        if prepared.scores is None:
            return None
        score_id_columns = {
            "score_id": score_ids[0].of(score_rank),
            "patient_pseudo_id": pseudo_id(patient_numbers.of(score_rank)),
            "admission_id": admission_ids.of(score_rank),
        }
        return commit.append(
            SCORES_TABLE,
            prepared.scores.withColumns(score_id_columns),
            meter=score_metrics,
        )

    written = run_concurrently(
        commit.spark,
        lambda: commit.append(
            PATIENTS_TABLE, records.to_patient_rows(forms), meter=patient_metrics
        ),
        lambda: commit.append(
            ADMISSIONS_TABLE, records.to_admission_rows(forms), meter=admission_metrics
        ),
        lambda: commit.append(
            REJECTS_TABLE,
            to_quarantine_records(rejected, prepared.entity),
            meter=reject_metrics,
        ),
        write_scores,
    )
    score_count, completed_count = (
        (0, 0)
        if prepared.scores is None
        else (score_metrics["rows"], score_metrics["completed"])
    )
    counts = {
        "records_in": prepared.total,
        "valid": prepared.valid,
        "rejected": prepared.total - prepared.valid,
        "pacientes_insertados": patient_metrics["rows"],
        "ingresos_insertados": admission_metrics["rows"],
        "triage_completed": completed_count,
        "triage_pending": score_count - completed_count,
        "rejects_persisted": reject_metrics["rows"],
    }
    return LoadResult(prepared.checked, *written, counts)


def record_metrics(commit: Commit, result: LoadResult, channel: str) -> None:
    """Append one row of counts for a non-empty load, so that dashboards do not have to scan the tables."""
    row = build_metrics_row(commit.spark, "loaded_at", **result.counts).where(
        "records_in > 0"
    )
    commit.append(LOAD_METRICS_TABLE, row.withColumn("channel", F.lit(channel)))
