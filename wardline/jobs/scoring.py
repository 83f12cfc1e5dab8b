"""Score forms with a pluggable scorer, and recover score rows left pending or orphaned by an outage."""

import logging
import math
import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clinical
from wardline.functions.binding import codegen_barrier
from wardline.jobs.alerts import upsert_operational_alerts
from wardline.jobs.decisions import (
    COMPLETED,
    FAILED,
    PENDING,
    SCORE_ORDER,
    with_differential,
    with_triage_decision,
)
from wardline.jobs.serials import SCORE_IDS
from wardline.operators.groups import latest_per_key, union_all
from wardline.operators.joins import salted_join
from wardline.operators.meter import RowMetrics
from wardline.session import materialize
from wardline.sources import keyed
from wardline.sources.store import Store
from wardline.sources.tables import (
    DISEASE_PROBABILITIES_TYPE,
    FORM_TYPE,
    SCORES_TABLE,
    TRIAGE_PROBABILITIES_TYPE,
    add_missing_columns,
)
from wardline.vocabulary import (
    CODES,
    CONDITIONS_FIELD,
    FORM_FIELDS,
    TRIAGE_CLASSES,
    TRIAGE_SUFFIXES,
)

# A scorer takes rows with a ``ficha_snapshot`` and adds the ``SCORER_OUTPUTS`` columns, which are null on failure.
# It may also add ``FAILURE_COLUMNS``. For Python code, ``ExternalScorer`` isolates failures within the task.
Scorer = Callable[[DataFrame], DataFrame]

SCORER_OUTPUTS = {
    "triage_probabilities": TRIAGE_PROBABILITIES_TYPE,
    "disease_probabilities": DISEASE_PROBABILITIES_TYPE,
    "triage_version": "string",
    "disease_version": "string",
}
FAILURE_COLUMNS = ("failure", "failure_cause")

MAX_ATTEMPTS = 3
AWAITING_PATIENT = "awaiting_patient_sync"

# Score rows that share this key are scoring attempts for the same form.
_FORM_KEY = ("patient_pseudo_id", "admission_id", "correlation_id")
# Health-check the scorer when this many splits fail in one round, and before attributing a failure to a single form.
_SPLITS_BEFORE_PROBE = 8
_PROBE_NUMERIC_VALUES = {
    "edad": 40,
    "peso_kg": 70,
    "altura_cm": 170,
    "intensidad_dolor": 2,
    "hora_envio": 12,
}
_MAX_UNION_INPUTS = 8

log = logging.getLogger(__name__)


def rule_scorer(forms: DataFrame) -> DataFrame:
    """Score forms with the clinical rules, giving each predicted class probability 1. Only null snapshots fail."""
    has_form = F.col("ficha_snapshot").isNotNull()
    classes = zip(TRIAGE_CLASSES, TRIAGE_SUFFIXES)
    one_hot_sql = ", ".join(
        f"double(_urgency = '{label}') AS {suffix}" for label, suffix in classes
    )
    disease = F.struct(
        clinical.disease_by_rules("ficha_snapshot").alias("label"),
        F.lit(1.0).alias("probability"),
    )
    version = codegen_barrier(F.lit("clinical-rules"))
    outputs = [F.expr(f"struct({one_hot_sql})"), F.array(disease), version, version]
    return (
        forms.withColumn("_urgency", clinical.triage_by_rules("ficha_snapshot"))
        .withColumns(
            {
                name: F.when(has_form, output)
                for name, output in zip(SCORER_OUTPUTS, outputs)
            }
        )
        .drop("_urgency")
    )


def unavailable_scorer(forms: DataFrame) -> DataFrame:
    """Add null scorer outputs so that every form stays pending."""
    return forms.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in SCORER_OUTPUTS.items()
        }
    )


def score_forms(
    forms: DataFrame, scorer: Scorer, id_column: str = "score_id"
) -> DataFrame:
    """Score forms and add ``status``, the triage decision, the differential and the average ``inference_time_ms``.

    Forms without a result stay pending, so none are lost in an outage. A form that makes the scorer raise does not
    block the others: see ``_score_with_failure_isolation``. Scores are materialized eagerly so that a later write
    error is not mistaken for an outage.
    """
    result_dfs, unscored_dfs = _score_with_failure_isolation(forms, scorer, id_column)
    return _with_decisions(
        union_all([*result_dfs, *map(_with_null_scores, unscored_dfs)])
    )


def _score_with_failure_isolation(
    forms: DataFrame, scorer: Scorer, id_column: str
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the scoring results, including per-row failures, and the batches left unscored by an outage.

    A scorer that reports failures per row, as all built-in scorers do, needs one Spark job. An error in a Spark
    expression fails the whole job, so the batch is bisected on the integer ``id_column`` to isolate the bad records.
    Bisection only stops early on an outage, when the scorer raises on empty input or on known-good forms.
    """
    result_dfs, bad_record_dfs, batches = [], [], [forms]
    while batches:
        outcomes = [(batch, _try_scoring(batch, scorer)) for batch in batches]
        result_dfs = _compact_frames(
            result_dfs
            + [scored_df for _, scored_df in outcomes if scored_df is not None]
        )
        failed_batches = [batch for batch, scored_df in outcomes if scored_df is None]
        if (
            failed_batches
            and batches[0] is forms
            and _try_scoring(forms.limit(0), scorer) is None
        ):
            return result_dfs, failed_batches
        id_ranges = [
            batch.agg(F.min(id_column), F.max(id_column)).first()
            for batch in failed_batches
        ]
        needs_health_check = len(failed_batches) >= _SPLITS_BEFORE_PROBE or any(
            low == high for low, high in id_ranges
        )
        if needs_health_check and not _is_scorer_healthy(scorer, forms, result_dfs):
            return result_dfs + bad_record_dfs, _compact_frames(failed_batches)
        batches = []
        for low, high in id_ranges:
            if low == high:
                bad_record_dfs.append(
                    _with_null_scores(forms.where(F.col(id_column) == low))
                )
            else:
                halves = (low, (low + high) // 2), ((low + high) // 2 + 1, high)
                batches += [
                    forms.where(F.col(id_column).between(*half)) for half in halves
                ]
        bad_record_dfs = _compact_frames(bad_record_dfs)
    return result_dfs + bad_record_dfs, []


def _is_scorer_healthy(
    scorer: Scorer, forms: DataFrame, result_dfs: list[DataFrame]
) -> bool:
    """Check whether the scorer handles a typical synthetic form or a previously scored one. Results are discarded."""
    values = {field: F.lit(codes[0]) for field, codes in CODES.items()} | {
        CONDITIONS_FIELD: F.array()
    }
    values |= {field: F.lit(value) for field, value in _PROBE_NUMERIC_VALUES.items()}
    synthetic_form = F.struct(
        *(values[field].alias(field) for field in FORM_FIELDS)
    ).cast(FORM_TYPE)
    probe_columns = {
        "ficha_snapshot": synthetic_form,
        "admission_id": F.lit(None).cast("long"),
    }
    probe_result = _try_scoring(
        materialize(forms.limit(1).withColumns(probe_columns)), scorer
    )
    if probe_result is not None and probe_result.where("failure IS NOT NULL").isEmpty():
        return True
    if not result_dfs:
        return False
    known_good_df = (
        union_all(result_dfs)
        .where("triage_probabilities IS NOT NULL")
        .select(*forms.columns)
        .limit(1)
    )
    return (
        not known_good_df.isEmpty() and _try_scoring(known_good_df, scorer) is not None
    )


def _compact_frames(dfs: list[DataFrame]) -> list[DataFrame]:
    """Union and materialize DataFrames in groups to keep the query plan of their final union small."""
    group_size = _MAX_UNION_INPUTS
    while len(dfs) > group_size:
        dfs = [
            materialize(union_all(dfs[start : start + group_size]))
            for start in range(0, len(dfs), group_size)
        ]
    return dfs


def _try_scoring(forms: DataFrame, scorer: Scorer) -> DataFrame | None:
    try:
        output_df = _with_failure_columns(scorer(forms)).select(
            *forms.columns, *SCORER_OUTPUTS, *FAILURE_COLUMNS
        )
        metrics = RowMetrics()
        start_time = time.perf_counter()
        scored_df = materialize(metrics.on(output_df))
    except Exception as error:
        log.warning("the scorer failed: %.300s", error)
        return None
    elapsed_ms = 1000 * (time.perf_counter() - start_time)
    return scored_df.withColumn(
        "inference_time_ms", F.lit(math.ceil(elapsed_ms / max(metrics["rows"], 1)))
    )


def _with_failure_columns(scored_df: DataFrame) -> DataFrame:
    missing_columns = (
        name for name in FAILURE_COLUMNS if name not in scored_df.columns
    )
    return scored_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )


def _with_null_scores(forms: DataFrame) -> DataFrame:
    return _with_failure_columns(unavailable_scorer(forms)).withColumn(
        "inference_time_ms", F.lit(None).cast("int")
    )


def _with_decisions(scored_df: DataFrame) -> DataFrame:
    has_result = F.expr(
        "triage_probabilities IS NOT NULL AND disease_probabilities IS NOT NULL"
    )
    outcome_columns = {
        "status": F.when(has_result, COMPLETED).otherwise(PENDING),
        "inference_time_ms": F.when(has_result, F.col("inference_time_ms")),
    }
    return with_differential(
        with_triage_decision(
            add_missing_columns(scored_df.withColumns(outcome_columns), SCORES_TABLE)
        )
    )


def rescore_pending(
    store: Store,
    now: datetime,
    scorer: Scorer = rule_scorer,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Retry every form whose latest score row is pending until it is scored or reaches ``max_attempts``.

    Outcomes are appended as new score rows, and each form that exhausts its attempts raises an operational alert. A
    scorer outage does not count as an attempt; the affected forms stay pending. Returns the new rows, which reference
    the pending row in ``retry_of`` and include ``attempts_before`` and ``attempts``.
    """
    with store.commit() as commit:
        pending_df = materialize(_get_pending_forms(store.read(SCORES_TABLE)))
        input_columns = pending_df.columns
        has_attempts_left = F.col("attempts") < max_attempts
        finished_dfs = [
            _with_decisions(_with_null_scores(pending_df.where(~has_attempts_left)))
        ]
        pending_df = pending_df.where(has_attempts_left)
        while not pending_df.isEmpty() and (
            result_dfs := _score_with_failure_isolation(pending_df, scorer, "retry_of")[
                0
            ]
        ):
            retried_df = _with_decisions(union_all(result_dfs)).withColumn(
                "attempts", F.col("attempts") + 1
            )
            if retried_df.where("failure IS NULL").isEmpty() and not _is_scorer_healthy(
                scorer, pending_df, []
            ):
                break
            should_retry = (F.col("status") == PENDING) & has_attempts_left
            finished_dfs.append(retried_df.where(~should_retry))
            pending_df = retried_df.where(should_retry).select(*input_columns)

        outcomes = union_all(finished_dfs).withColumns(
            {
                "status": F.when(F.col("status") == COMPLETED, COMPLETED).otherwise(
                    FAILED
                ),
                # The outcome must be the form's latest row even if clock skew put the pending row in the future.
                "ingested_at": F.greatest(
                    F.timestamp_micros(F.unix_micros("ingested_at") + 1), F.lit(now)
                ),
                "processed_by": F.lit("automation:rescore"),
            }
        )
        inserted_df = commit.append(
            SCORES_TABLE, SCORE_IDS.assign(commit, outcomes, ["retry_of"], "score_id")
        )
        exhausted_df = inserted_df.where(F.col("status") == FAILED).select(
            "retry_of", "patient_pseudo_id", "attempts"
        )
        upsert_operational_alerts(
            commit, exhausted_df, "prediction_failed", subject="retry_of", at=F.lit(now)
        )
    return inserted_df


def _get_pending_forms(scores: DataFrame) -> DataFrame:
    is_pending = F.col("status") == PENDING
    # Only pending rows need their snapshot, so null out the rest to reduce shuffle size.
    details = F.when(
        is_pending, F.struct("ficha_snapshot", "source", "reconciliation_status")
    ).alias("pending")
    latest_df = latest_per_key(
        scores.select(*_FORM_KEY, *SCORE_ORDER, details),
        _FORM_KEY,
        SCORE_ORDER,
        F.count("pending").alias("attempts"),
    )
    return latest_df.where("pending IS NOT NULL").selectExpr(
        *_FORM_KEY,
        "score_id AS retry_of",
        "ingested_at",
        "pending.*",
        "attempts AS attempts_before",
        "attempts",
    )


def reconcile_orphans(
    store: Store,
    patients: DataFrame,
    now: datetime,
    stale_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Clear the orphan flag on score rows whose patient now exists, and alert on orphans older than ``stale_after``.

    Reconciling a row resolves its alert. Returns every flagged row with its ``outcome``: reconciled, stale or waiting.
    """
    patient_ids = patients.select(
        F.col("pseudo_id").alias("patient_pseudo_id"), F.lit(True).alias("known")
    )
    outcome = (
        F.when(F.col("known"), "reconciled")
        .when(F.col("ingested_at") < F.lit(now - stale_after), "stale")
        .otherwise("waiting")
    )
    is_reconciled = F.col("outcome") == "reconciled"
    is_stale = F.col("outcome") == "stale"
    updates: dict[str, Column] = {
        "reconciliation_status": F.when(~is_reconciled, AWAITING_PATIENT),
        "reconciled_at": F.when(is_reconciled, F.lit(now)),
        "alert_type": F.when(is_stale, "orphan_record_stale"),
    }
    with store.commit() as commit:
        orphans = store.read(SCORES_TABLE).where(
            F.col("reconciliation_status") == AWAITING_PATIENT
        )
        joined_df = salted_join(
            orphans, patient_ids, "patient_pseudo_id", ["score_id"], "left"
        ).withColumn("outcome", outcome)
        result_df = materialize(joined_df.withColumns(updates).drop("known"))
        keyed.upsert(
            commit,
            SCORES_TABLE,
            result_df.where(is_reconciled).drop("outcome", "alert_type"),
            ["score_id"],
        )
        alert_rows = result_df.where(is_stale | is_reconciled).select(
            "score_id", "patient_pseudo_id", "ingested_at", "outcome"
        )
        upsert_operational_alerts(
            commit,
            alert_rows,
            "orphan_record_stale",
            subject="score_id",
            at=F.lit(now),
            active=is_stale,
        )
    return result_df
