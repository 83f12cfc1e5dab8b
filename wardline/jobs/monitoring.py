"""Monitoring queries and retention policies for domain events and logs."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.json_text import parse_json_object
from wardline.operators.groups import union_all
from wardline.operators.ordering import with_running_sums
from wardline.operators.paging import take_page
from wardline.sources import keyed, upkeep
from wardline.sources.store import Commit, Store
from wardline.sources.tables import EVENTS_TABLE, LOGS_TABLE

# The events that end a run, and the correlation id of events outside any run.
TERMINAL_EVENTS = (
    "pipeline.run.end",
    "pipeline.online.end",
    "pipeline.online.rejected",
)
NO_RUN_ID = "-"

EVENT_RETENTION = timedelta(days=90)
LOG_RETENTION = timedelta(hours=168)


def build_run_timelines(events: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the events of one or all runs, with a chronological ``position`` and per-run ``total`` and ``finished``."""
    run_events = events.where(
        F.col("correlation_id").isNotNull()
        if run_id is None
        else F.col("correlation_id") == run_id
    )
    filled = run_events.fillna(
        {"service": "", "event": "", "message": "", "level": "info", "payload": "{}"}
    )
    is_terminal = F.col("event").isin(*TERMINAL_EVENTS).cast("int")
    numbered = with_running_sums(
        filled,
        ["correlation_id"],
        ["ts", "event_id"],
        position=F.lit(1),
        ends=is_terminal,
    )
    return numbered.selectExpr(
        *events.columns,
        "position",
        "position_total AS total",
        "ends_total > 0 AS finished",
    )


def read_run_timeline(store: Store, run_id: str) -> DataFrame:
    """Read the timeline of one run or request. Scans a single bucket if events are bucketed by ``correlation_id``."""
    return build_run_timelines(
        keyed.lookup(store, EVENTS_TABLE, correlation_id=run_id), run_id
    )


def run_states(events: DataFrame) -> DataFrame:
    """Return each run's ``state`` (completed, failed or running) and event counts. Supports streaming DataFrames."""
    runs = (
        events.where(F.col("correlation_id") != NO_RUN_ID)
        .groupBy("correlation_id")
        .agg(
            F.count_if(F.col("event").isin(*TERMINAL_EVENTS)).alias("ends"),
            F.count("*").alias("events"),
            F.expr("count_if(level = 'warning') AS warnings"),
            F.expr("count_if(level = 'error') AS errors"),
            F.min("ts").alias("started_at"),
            F.max(F.struct("ts", "event_id", "event")).alias("last"),
        )
    )
    return runs.selectExpr(
        "correlation_id",
        "CASE WHEN ends > 0 THEN 'completed' WHEN errors > 0 THEN 'failed' ELSE 'running' END AS state",
        "events",
        "warnings",
        "errors",
        "started_at",
        "last.ts AS last_event_at",
        "last.event AS last_event",
    )


def count_events_by_level(events: DataFrame) -> DataFrame:
    """Count events by level and service, with each service's ``share`` of the level's total."""
    filled = events.fillna({"level": "info", "service": "unknown"})
    counts = filled.groupBy("level", "service").agg(F.count("*").alias("events"))
    totals = counts.withColumn(
        "level_total", F.sum("events").over(Window.partitionBy("level"))
    )
    return totals.withColumn("share", F.col("events") / F.col("level_total"))


def get_latest_events(
    events: DataFrame,
    name: str | None = None,
    level: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the latest events with their ``position`` (newest first), optionally filtered by ``name`` or ``level``."""
    if name is not None:
        events = events.where(F.col("event") == name)
    if level is not None:
        events = events.where(F.col("level") == level)
    return take_page(events, [F.desc("ts"), F.desc("event_id")], limit)


def search_logs(
    logs: DataFrame,
    labels: Mapping[str, str],
    text: str,
    since: datetime | None = None,
    until: datetime | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return distinct lines that match all ``labels`` and contain the literal ``text``. ``limit`` keeps the newest."""
    matches = logs.where(
        F.col("line").contains(text)
        & clock.in_half_open_range(F.col("logged_at"), since, until)
    )
    for label, value in labels.items():
        matches = matches.where(F.col(label) == value)
    dedup_keys = ["container", "logstream", "logged_at", "line"]
    lines = matches.groupBy(*dedup_keys).agg(F.count("*").alias("times_collected"))
    if limit is not None:
        lines = lines.orderBy(F.desc("logged_at"), *dedup_keys).limit(limit)
    metrics = parse_json_object("line", "records_in bigint, duration_ms bigint")
    return lines.withColumn("numbers", metrics).select(*lines.columns, "numbers.*")


def summarize_traces(events: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Summarize domain events and log entries by correlation id: counts, errors, services and time span."""
    sources = [
        events.selectExpr(
            "correlation_id",
            "service",
            "ts",
            "true AS is_event",
            "level = 'error' AS is_error",
        ),
        log_entries.selectExpr(
            "correlation_id",
            "service_name AS service",
            "logged_at AS ts",
            "false AS is_event",
            "level IN ('ERROR', 'CRITICAL') AS is_error",
        ),
    ]
    return (
        union_all(sources)
        .where(F.col("correlation_id") != NO_RUN_ID)
        .groupBy("correlation_id")
        .agg(
            F.expr("count_if(is_event) AS events"),
            F.expr("count_if(NOT is_event) AS log_lines"),
            F.expr("count_if(is_event AND is_error) AS error_events"),
            F.expr("count_if(NOT is_event AND is_error) AS error_lines"),
            F.sort_array(F.collect_set("service")).alias("services"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )


def enforce_retention(
    store: Store,
    now: datetime,
    event_retention: timedelta = EVENT_RETENTION,
    log_retention: timedelta = LOG_RETENTION,
) -> DataFrame:
    """Remove events and log lines older than their retention periods from the store's tables.

    The tables are partitioned by day, so expired partitions are dropped without being read. Returns the original,
    removed and remaining row counts per table and UTC day. A full scan happens only if that report is evaluated.
    """
    policies = {
        EVENTS_TABLE: ("ts", now - event_retention),
        LOGS_TABLE: ("logged_at", now - log_retention),
    }
    policies = {table: policy for table, policy in policies.items() if store.has(table)}
    if not policies:
        raise ValueError(f"the store holds neither {EVENTS_TABLE} nor {LOGS_TABLE}")

    def read_record_dates(is_before: bool) -> list[DataFrame]:
        before_flag = F.lit(is_before).alias("before")
        return [
            store.read(table).select(
                F.lit(table).alias("table_name"),
                clock.utc_date(time_column).alias("record_date"),
                before_flag,
            )
            for table, (time_column, _) in policies.items()
        ]

    def expire_records(commit: Commit) -> list[DataFrame]:
        dates_before = read_record_dates(is_before=True)
        for table, (time_column, cutoff) in policies.items():
            upkeep.expire(commit, table, time_column, cutoff)
        return dates_before

    return (
        union_all(
            [*store.transact(expire_records), *read_record_dates(is_before=False)]
        )
        .groupBy("table_name", "record_date")
        .agg(
            F.expr("count_if(before) AS rows_before"),
            F.expr("count_if(before) - count_if(NOT before) AS rows_removed"),
            F.expr("count_if(NOT before) AS rows_kept"),
        )
    )
