"""Monitoring streams for run states, daily totals, latest scores and log shipping."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.jobs.daily import get_finished_runs
from wardline.jobs.decisions import SCORE_ORDER, with_triage_decision
from wardline.jobs.monitoring import run_states
from wardline.operators.groups import latest_per_key
from wardline.operators.meter import RowMetrics, build_metrics_row
from wardline.session import run_concurrently
from wardline.sources import logs
from wardline.sources.store import Commit, Store
from wardline.sources.tables import LOGS_TABLE
from wardline.streaming.runner import (
    deduplicate_stream,
    start_upsert_stream,
    materialize_batch,
    start,
)
from wardline.vocabulary import RUN_COUNTERS

RUN_STATES_TABLE = "run_states"
DAILY_TOTALS_TABLE = "daily_totals"
LATEST_SCORES_TABLE = "latest_scores"
SHIPMENTS_TABLE = "log_shipments"


def follow_runs(
    store: Store, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each run's state and event counts as events arrive."""
    return start_upsert_stream(
        run_states(events), store, RUN_STATES_TABLE, ["correlation_id"], every
    )


def total_days(
    store: Store,
    events: DataFrame,
    every: timedelta | None = None,
    horizon: timedelta | None = None,
) -> StreamingQuery:
    """Upsert totals for finished batch runs per UTC day, deduplicating redelivered end events."""
    runs = deduplicate_stream(
        get_finished_runs(events), ["ts", "correlation_id", "payload"], "ts", horizon
    )
    sum_aggs = (F.expr(f"sum(ifnull({name}, 0)) AS {name}") for name in RUN_COUNTERS)
    daily_totals = runs.groupBy("report_date").agg(
        F.count("*").alias("runs"), *sum_aggs
    )
    return start_upsert_stream(
        daily_totals, store, DAILY_TOTALS_TABLE, ["report_date"], every
    )


def track_latest_scores(
    store: Store, form_scores: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each patient's latest score, regardless of status, along with their total score count."""
    keys = ["patient_pseudo_id"]
    scores = with_triage_decision(form_scores).select(
        *keys, *SCORE_ORDER, "status", "triage_version", "triage_class"
    )
    latest_scores = latest_per_key(
        scores, keys, SCORE_ORDER, F.count("*").alias("scores_seen")
    )
    return start_upsert_stream(latest_scores, store, LATEST_SCORES_TABLE, keys, every)


def ship_logs(
    store: Store,
    lines: DataFrame,
    every: timedelta | None = None,
    horizon: timedelta | None = None,
    project: str = logs.PROJECT,
    max_delay: timedelta = logs.MAX_DELAY,
) -> StreamingQuery:
    """Deduplicate the project's log lines and store them by date. Each batch reports how many late lines it dropped."""
    is_on_time = logs.is_within_max_delay(max_delay)
    project_lines = lines.where(F.col("compose_project") == project)
    # Deduplicate by digest to keep full lines out of the state store.
    on_time_lines = project_lines.where(is_on_time).withColumn(
        "digest", logs.line_digest()
    )
    unique_lines = deduplicate_stream(
        on_time_lines, ["digest"], "collected_at", horizon
    )
    dropped_markers = project_lines.where(~is_on_time).select(
        F.lit(True).alias("dropped")
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        metrics = RowMetrics(
            shipped="count_if(dropped IS NULL)", dropped="count(dropped)"
        )
        entries = logs.parse_log_lines(
            materialize_batch(metrics.on(batch_df), store).where("dropped IS NULL")
        )
        metrics_df = build_metrics_row(
            store.spark,
            "shipped_at",
            lines_shipped=metrics["shipped"],
            lines_dropped=metrics["dropped"],
        )
        run_concurrently(
            store.spark,
            lambda: commit.append(LOGS_TABLE, entries, dated_by="logged_at"),
            lambda: commit.append(SHIPMENTS_TABLE, metrics_df),
        )

    combined_df = unique_lines.select(*logs.LINE_COLUMNS).unionByName(
        dropped_markers, allowMissingColumns=True
    )
    return start(combined_df, store, "log_shipping", process_batch, every)
