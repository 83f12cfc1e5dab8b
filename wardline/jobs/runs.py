"""Track batch runs with per-run summaries, stage events and the daily aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.jobs import events, uploads
from wardline.jobs.daily import upsert_latest_runs
from wardline.jobs.events import event, warning_if
from wardline.jobs.quality import build_quarantine_event
from wardline.operators.groups import union_all
from wardline.session import run_concurrently
from wardline.sources.store import Commit
from wardline.vocabulary import RUN_COUNTERS

RUNS_TABLE = "intake_runs"
SUMMARY_COUNTERS = (*RUN_COUNTERS, "rejects_persisted")

# The non-counter columns of a run summary and their SQL types.
_RUN_METADATA_TYPES = {
    "file_key": "string",
    "started_at": "timestamp",
    "reason": "string",
    "size_bytes": "bigint",
    "content_hash": "string",
}


def summarize_runs(commit: Commit, metric_dfs: list[DataFrame]) -> DataFrame:
    """Append and return one summary row per run.

    Each input has a ``run_id`` and any subset of the counter and metadata columns. A ``reason`` marks a run as failed.
    """
    return commit.append(RUNS_TABLE, _build_summaries(metric_dfs))


def record_run_events(
    commit: Commit, runs: DataFrame, dropped_columns: DataFrame, scoring: bool
) -> None:
    """Record events for the given run summaries and update the daily aggregate."""
    run_events = events.build_events(
        runs, *_build_run_events(scoring), run="run_id", at="started_at"
    )
    dropped_column_events = uploads.build_dropped_column_events(
        dropped_columns, at="started_at"
    )
    run_concurrently(
        commit.spark,
        lambda: upsert_latest_runs(commit, run_events),
        lambda: events.record(commit, run_events.union(dropped_column_events)),
    )


def _build_summaries(metric_dfs: list[DataFrame]) -> DataFrame:
    defaults = {
        name: f"{data_type}(NULL)" for name, data_type in _RUN_METADATA_TYPES.items()
    } | dict.fromkeys(SUMMARY_COUNTERS, "0")
    combined_df = union_all(
        df.selectExpr(
            "*",
            *(
                f"{value} AS {name}"
                for name, value in defaults.items()
                if name not in df.columns
            ),
        )
        for df in metric_dfs
    )
    sums = [F.sum(name).alias(name) for name in SUMMARY_COUNTERS]
    # Pre-aggregate the counters to reduce the input to the string aggregates, which require a sort.
    preaggregated_df = combined_df.groupBy("run_id", *_RUN_METADATA_TYPES).agg(*sums)
    runs = preaggregated_df.groupBy("run_id").agg(
        *(F.min(name).alias(name) for name in _RUN_METADATA_TYPES), *sums
    )
    return runs.withColumn(
        "status", F.expr("if(reason IS NULL, 'completed', 'failed')")
    )


def _build_run_events(scoring: bool) -> list[Column]:
    """Build the expressions that derive a run's events from its summary row."""
    file = F.col("file_key").alias("file")
    succeeded = F.col("reason").isNull()
    has_rejects = F.col("rejected") > 0
    run_date = clock.utc_date("started_at").alias("date")
    has_pending = F.col("triage_pending") > 0
    return [
        event(
            "pipeline.run.start",
            "Batch run started",
            file,
            F.lit(scoring).alias("apply_triage"),
        ),
        uploads.build_file_rejection_event(),
        event(
            "pipeline.file.read",
            "File read",
            file,
            "records_in",
            "size_bytes",
            "content_hash",
            when=succeeded,
        ),
        event(
            "pipeline.validation.done",
            "Forms checked",
            "valid",
            "rejected",
            level=warning_if(has_rejects),
            when=succeeded,
        ),
        event(
            "pipeline.transformation.done",
            "Forms pseudonymised",
            F.col("valid").alias("records"),
            when=succeeded,
        ),
        event(
            "pipeline.loading.done",
            "Forms loaded",
            "pacientes_insertados",
            "ingresos_insertados",
            when=succeeded,
        ),
        build_quarantine_event(F.col("rejects_persisted")),
        event(
            "pipeline.ml.done",
            "Forms scored",
            "triage_completed",
            "triage_pending",
            level=warning_if(has_pending),
            when=has_pending | (F.col("triage_completed") > 0),
        ),
        event(
            "pipeline.aggregates.updated",
            "Daily aggregate updated",
            run_date,
            when=succeeded,
        ),
        event(
            "pipeline.run.end",
            "Batch run completed",
            "run_id",
            file,
            *SUMMARY_COUNTERS,
            when=succeeded,
        ),
    ]
