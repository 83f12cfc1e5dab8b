"""An incrementally maintained board of all patients with their latest admission and prediction.

Every aggregate is a sum or a maximum, so each batch is reduced to one row per patient and merged into the stored row
regardless of arrival order. Rows are bucketed by patient. An admission or score that arrives before its patient record
is stored, but its row is hidden from the board until that record arrives.
"""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.jobs.decisions import SCORE_ORDER, with_differential, with_triage_decision
from wardline.operators.meter import RowMetrics, build_metrics_row
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed
from wardline.sources.store import Commit, Store
from wardline.streaming.runner import materialize_batch, start

BOARD_TABLE = "patient_board"
BOARD_UPDATES_TABLE = "patient_board_updates"


def keep_board(
    store: Store,
    patients: DataFrame,
    admissions: DataFrame,
    form_scores: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Update the board from three streams, recording rows read and patients added and updated for each batch."""
    return start(
        to_board_updates(patients, admissions, form_scores),
        store,
        BOARD_TABLE,
        apply_changes,
        every,
    )


def to_board_updates(
    patients: DataFrame, admissions: DataFrame, form_scores: DataFrame
) -> DataFrame:
    """Map new rows from the three inputs, batch or streaming, to the board table's schema and union them."""
    admission = F.struct("fecha_ingreso", "admission_id", "motivo_principal").alias(
        "admission"
    )
    prediction = F.struct(*SCORE_ORDER, "status", "triage_class", "disease").alias(
        "score"
    )
    decisions = with_differential(with_triage_decision(form_scores))
    updates = [
        patients.select("pseudo_id", F.struct("edad", "sexo").alias("patient")),
        admissions.select(
            F.col("paciente_pseudo_id").alias("pseudo_id"),
            admission,
            F.expr("1L AS admissions"),
        ),
        decisions.select(F.col("patient_pseudo_id").alias("pseudo_id"), prediction),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), updates)


def apply_changes(commit: Commit, changes: DataFrame) -> None:
    """Merge rows from ``to_board_updates`` into the board, reading and rewriting only the affected buckets."""
    input_metrics = RowMetrics(read="ifnull(sum(rows_read), 0)")
    batch_df = materialize_batch(
        input_metrics.on(
            _aggregate_by_patient(changes, F.count("*").alias("rows_read"))
        ),
        commit.store,
    )
    updates = (
        batch_df.where("pseudo_id IS NOT NULL")
        .drop("rows_read")
        .withColumn("was_shown", F.lit(False))
    )
    if commit.has(BOARD_TABLE):
        existing_df = keyed.read_matching_rows(
            commit, BOARD_TABLE, updates, ["pseudo_id"]
        )
        combined_df = updates.unionByName(
            existing_df.withColumn("was_shown", F.col("patient").isNotNull())
        )
        updates = _aggregate_by_patient(
            combined_df, F.max("was_shown").alias("was_shown")
        )
    upsert_metrics = RowMetrics(
        added="count_if(patient IS NOT NULL AND NOT was_shown)",
        updated="count_if(was_shown)",
    )
    updates = materialize(upsert_metrics.on(updates)).drop("was_shown")
    counts = {
        "rows_read": input_metrics["read"],
        "patients_added": upsert_metrics["added"],
        "patients_updated": upsert_metrics["updated"],
    }
    run_concurrently(
        commit.spark,
        lambda: keyed.upsert(commit, BOARD_TABLE, updates, ["pseudo_id"]),
        lambda: commit.append(
            BOARD_UPDATES_TABLE, build_metrics_row(commit.spark, "updated_at", **counts)
        ),
    )


def read_board(store: Store, pseudo_id: str | None = None) -> DataFrame:
    """Read the whole board, or look up one patient's row by reading a single bucket."""
    df = (
        store.read(BOARD_TABLE)
        if pseudo_id is None
        else keyed.lookup(store, BOARD_TABLE, pseudo_id=pseudo_id)
    )
    return df.where("patient IS NOT NULL").selectExpr(
        "pseudo_id",
        "patient.*",
        "ifnull(admissions, 0) AS admissions",
        "admission.admission_id",
        "admission.fecha_ingreso",
        "admission.motivo_principal",
        "score.score_id",
        "score.status AS triage_status",
        "score.triage_class",
        "score.disease AS disease_top_label",
    )


def _aggregate_by_patient(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    # Each struct starts with its ordering fields, so max() selects the latest value.
    latest_aggs = (
        F.max(name).alias(name) for name in ("patient", "admission", "score")
    )
    return df.groupBy("pseudo_id").agg(
        *latest_aggs, F.sum("admissions").alias("admissions"), *extra_aggs
    )
