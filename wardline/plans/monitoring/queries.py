"""Run timelines, event lookups, logs and retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import monitoring
from wardline.jobs.events import to_log_lines
from wardline.jobs.reconciliation import reconcile_runs
from wardline.operators.groups import union_all
from wardline.plans.common import (
    AS_OF,
    run_available_now,
    run_available_now_ordered,
    open_or_create_store,
)
from wardline.sources.logs import MAX_DELAY, PROJECT, log_entries
from wardline.sources.tables import read_table, read_tables
from wardline.streaming import error_rates
from wardline.streaming import monitoring as streams


def run_event_timeline(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return each run's events in time order, with the event count and whether the run has finished."""
    return monitoring.build_run_timelines(
        read_table(spark, data_dir, "system_events"), run_id
    ).select(
        "event_id",
        "correlation_id",
        "position",
        "ts",
        "service",
        "event",
        "level",
        "message",
        "payload",
        "total",
        "finished",
    )


def run_status_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track each run's state (running, completed or failed) from the event stream."""
    store = run_available_now(
        streams.follow_runs,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "system_events",
    )
    return store.read(streams.RUN_STATES_TABLE)


def event_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domain events by level and service."""
    return monitoring.count_events_by_level(
        read_table(spark, data_dir, "system_events")
    )


def recent_event_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest validation results and the ten latest warnings for routine monitoring."""
    events = read_table(spark, data_dir, "system_events")
    lookups = {
        "validation": monitoring.get_latest_events(
            events, name="pipeline.validation.done", limit=5
        ),
        "warning": monitoring.get_latest_events(events, level="warning", limit=10),
    }
    output_columns = (
        "int(position) AS position",
        "event_id",
        "ts",
        "event",
        "level",
        "correlation_id",
        "message",
    )
    return union_all(
        df.selectExpr(f"'{name}' AS lookup", *output_columns)
        for name, df in lookups.items()
    )


def event_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each domain event as a structured JSON log line for a log store."""
    return to_log_lines(read_table(spark, data_dir, "system_events"))


def log_shipping_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream container logs into a labelled log store by day, dropping lines that arrive too late."""
    store = run_available_now(
        streams.ship_logs,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "container_logs",
    )
    return store.read(monitoring.LOGS_TABLE)


def service_error_rate_stream(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = timedelta(hours=1),
    max_delay: timedelta = MAX_DELAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Stream logs into finalised line and error counts per service and window, recording late lines as corrections."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    window_config = error_rates.WindowConfig(window, max_delay)
    order_by = ["collected_at", "logged_at", "line"]
    run_available_now_ordered(
        error_rates.publish_error_rates,
        store,
        data_dir,
        "container_logs",
        order_by,
        schedule=window_config,
    )
    error_rates.finish(store)
    return error_rates.error_rates(store)


def log_search(
    spark: SparkSession,
    data_dir: str,
    service: str = "pipeline",
    text: str = "pipeline.run.end",
) -> DataFrame:
    """Return a service's log lines that contain the given text."""
    labels = {"compose_project": PROJECT, "compose_service": service}
    return monitoring.search_logs(
        read_table(spark, data_dir, "container_logs"), labels, text
    )


def correlation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run or request across services using its domain events and log lines."""
    events, logs = read_tables(spark, data_dir, "system_events", "container_logs")
    return monitoring.summarize_traces(events, log_entries(logs))


def event_log_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Expire events after 90 days and log lines after 168 hours in copies of both tables, and return a summary."""
    store = open_or_create_store(
        spark, data_dir, "system_events", "container_logs", at=store_dir
    )
    return monitoring.enforce_retention(store, now)


def run_load_reconciliation(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Reconcile each run's stored patients, admissions and predictions against its reported summary."""
    tables = read_tables(
        spark, data_dir, "system_events", "patients", "admissions", "form_scores"
    )
    return reconcile_runs(*tables, run_id)
