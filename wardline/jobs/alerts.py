"""Deduplicated alerts derived from system events, and operational alerts raised by other jobs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.functions.binding import non_null_pushdown_barrier
from wardline.functions.json_text import parse_json_object, string_value
from wardline.operators.meter import RowMetrics, build_metrics_row
from wardline.operators.ordering import with_running_sums
from wardline.operators.paging import paginate, take_page
from wardline.operators.throttle import throttle
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed
from wardline.sources.store import Commit, Store

ALERTS_TABLE = "alerts"
SCANS_TABLE = "alert_scans"
OPERATIONAL_ALERTS_TABLE = "operational_alerts"

LOOK_BACK = timedelta(minutes=10)

# Columns taken from an alert's first and last events. Both start with the event timestamp and id, so the min
# and max structs identify the correct events regardless of the order in which events and alerts are merged.
_FIRST_SEEN_COLUMNS = (
    "first_seen_at",
    "source_event_id",
    "severity",
    "source_event",
    "source_service",
    "correlation_id",
    "message",
    "payload",
)
_LAST_SEEN_COLUMNS = ("last_seen_at", "last_event_id", "last_message", "last_payload")


@dataclass(frozen=True)
class AlertScanResult:
    """The alerts upserted by a merge, and its stored report: events scanned, alerts inserted and alerts existing."""

    alerts: DataFrame
    report: DataFrame


def filter_alert_events(events: DataFrame) -> DataFrame:
    """Filter to warning and error events, fill nulls with defaults and add a ``dedup_key`` column."""
    defaults = {
        "event": "unknown",
        "service": "unknown",
        "correlation_id": "-",
        "message": "",
        "payload": "{}",
    }
    alert_events = events.where("level IN ('warning', 'error')").fillna(defaults)
    return alert_events.withColumn(
        "dedup_key", F.concat_ws(":", "event", "correlation_id", "level")
    )


def aggregate_alerts(events: DataFrame) -> DataFrame:
    """Aggregate events into one alert per ``dedup_key``, with its first and last occurrence and ``events`` count."""
    first_event = F.struct(
        "ts",
        "event_id",
        "level",
        "event",
        "service",
        "correlation_id",
        "message",
        "payload",
    )
    last_event = F.struct("ts", "event_id", "message", "payload")
    grouped = filter_alert_events(events).groupBy("dedup_key")
    aggregated = grouped.agg(
        F.min(first_event).alias("first"),
        F.max(last_event).alias("last"),
        F.count("*").alias("events"),
    )
    return aggregated.select("dedup_key", "first.*", "last.*", "events").toDF(
        "dedup_key", *_FIRST_SEEN_COLUMNS, *_LAST_SEEN_COLUMNS, "events"
    )


def merge_events(commit: Commit, events: DataFrame) -> AlertScanResult:
    """Upsert alerts by ``dedup_key``, opening new ones and updating existing ones. The upsert is idempotent.

    Only the buckets containing the affected keys are read and rewritten.
    """
    updates = aggregate_alerts(events).select(
        "dedup_key",
        F.struct(*_FIRST_SEEN_COLUMNS).alias("first"),
        F.struct(*_LAST_SEEN_COLUMNS).alias("last"),
        "events",
    )
    if commit.has(ALERTS_TABLE):
        updates = materialize(updates)
        existing = keyed.read_matching_rows(
            commit, ALERTS_TABLE, updates, ["dedup_key"]
        ).select(
            "dedup_key",
            "status",
            F.struct(*_FIRST_SEEN_COLUMNS).alias("old_first"),
            F.struct(*_LAST_SEEN_COLUMNS).alias("old_last"),
        )
        updates = updates.join(existing, "dedup_key", "left").withColumns(
            {
                "first": F.least("first", "old_first"),
                "last": F.greatest("last", "old_last"),
            }
        )
    else:
        updates = updates.withColumn("status", F.lit(None).cast("string"))
    merged = updates.selectExpr(
        "dedup_key",
        "coalesce(status, 'open') AS status",
        "first.*",
        "last.*",
        "status IS NULL AS inserted",
        "events AS events_scanned",
        "events - int(status IS NULL) AS existing_hits",
    )
    metrics = RowMetrics(
        events="ifnull(sum(events_scanned), 0)", inserted="count_if(inserted)"
    )
    alerts = materialize(metrics.on(merged))
    counts = {
        "events_scanned": metrics["events"],
        "alerts_inserted": metrics["inserted"],
    }
    totals = build_metrics_row(
        commit.spark,
        "scanned_at",
        **counts,
        alerts_existing=metrics["events"] - metrics["inserted"]
    )
    upsert_rows = alerts.select(
        "dedup_key", "status", *_FIRST_SEEN_COLUMNS, *_LAST_SEEN_COLUMNS
    )
    _, report = run_concurrently(
        commit.spark,
        lambda: keyed.upsert(commit, ALERTS_TABLE, upsert_rows, ["dedup_key"]),
        lambda: commit.append(SCANS_TABLE, totals),
    )
    return AlertScanResult(alerts, report)


def scan_recent(
    store: Store, events: DataFrame, now: datetime, look_back: timedelta = LOOK_BACK
) -> AlertScanResult:
    """Merge the events in the look-back window (both bounds inclusive) into the alerts table."""
    recent_events = events.where(F.col("ts").between(now - look_back, now))
    return store.transact(lambda commit: merge_events(commit, recent_events))


def find_alert(store: Store, dedup_key: str) -> DataFrame:
    """Look up a stored alert by ``dedup_key``, reading only its bucket."""
    return keyed.lookup(store, ALERTS_TABLE, dedup_key=dedup_key)


def build_throttled_notifications(
    events: DataFrame, period: timedelta = LOOK_BACK
) -> DataFrame:
    """Return notifications throttled to be at least ``period`` apart for each alert type and correlation id."""
    alert_events = filter_alert_events(events).withColumnRenamed("event", "alert_type")
    return throttle(
        alert_events, ["alert_type", "correlation_id"], "ts", "event_id", period
    ).drop("last_event_id")


def search(
    alerts: DataFrame,
    severity: str | None = None,
    alert_type: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    page: int | None = None,
) -> DataFrame:
    """Filter alerts by severity, type and last-seen time range, and paginate them most recently seen first."""
    matches = alerts.where(
        clock.in_half_open_range(F.col("last_seen_at"), since, until)
    )
    if severity is not None:
        matches = matches.where(F.col("severity") == severity)
    if alert_type is not None:
        matches = matches.where(F.col("source_event") == alert_type)
    return paginate(matches, [F.desc("last_seen_at"), F.asc("dedup_key")], page)


def get_top_alert_types(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` event types ranked by alert count."""
    by_type = aggregate_alerts(
        events.withColumns({"message": F.lit(""), "payload": F.lit("")})
    ).groupBy(F.col("source_event").alias("alert_type"))
    counts = by_type.agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("severity") == "error").alias("error_alerts"),
        F.sum("events").alias("events"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    top_types = take_page(counts, [F.desc("alerts"), F.asc("alert_type")], limit)
    return top_types.selectExpr(
        "alert_type",
        "int(position) AS ranking",
        "alerts",
        "error_alerts",
        "events",
        "last_seen_at",
    )


def detect_outages(
    events: DataFrame, duration_threshold: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find streaks of failed health checks longer than ``duration_threshold``. Only a healthy check ends a streak."""
    checks = (
        events.where(F.col("event") == "health.check")
        .select(
            "event_id",
            "ts",
            non_null_pushdown_barrier(
                parse_json_object("payload", "target variant, healthy boolean")
            ).alias("check"),
        )
        .select(
            "event_id",
            "ts",
            string_value(F.col("check.target")).alias("target"),
            "check.healthy",
        )
        .dropna()
    )
    with_recoveries = with_running_sums(
        checks, ["target"], ["ts", "event_id"], recoveries=F.col("healthy").cast("int")
    )
    # Gaps and islands: a streak and the healthy check that ends it share the same count of preceding healthy checks.
    streaks = with_recoveries.groupBy(
        "target", F.expr("recoveries - int(healthy)")
    ).agg(
        F.min(F.struct("ts", "event_id")).alias("first"),
        F.expr("max(ts) FILTER (WHERE NOT healthy) AS last_failed_at"),
        F.expr("max(ts) FILTER (WHERE healthy) AS recovered_at"),
        F.expr("count_if(NOT healthy) AS failed_checks"),
    )
    outages = streaks.where(
        clock.micros_between("first.ts", "last_failed_at")
        > clock.to_micros(duration_threshold)
    )
    return outages.selectExpr(
        "first.event_id AS first_event_id",
        "target",
        "first.ts AS started_at",
        "last_failed_at",
        "recovered_at",
        "failed_checks",
    )


def alert_on_outages(
    store: Store,
    events: DataFrame,
    duration_threshold: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Raise one operational alert per outage, and return the outages."""
    outages = materialize(detect_outages(events, duration_threshold))
    with store.commit() as commit:
        upsert_operational_alerts(
            commit, outages, "service_outage", subject="first_event_id", at="started_at"
        )
    return outages


def upsert_operational_alerts(
    commit: Commit,
    findings: DataFrame,
    alert_type: str,
    subject: Column | str,
    at: Column | str,
    active: Column | bool = True,
) -> None:
    """Upsert one alert per ``subject``, keeping the first finding's timestamp and the latest finding's details.

    A finding that is not ``active`` resolves the subject's existing alert, if any, and never creates a new one.
    """
    alerts = findings.select(
        F.concat_ws(":", F.lit(alert_type), subject).alias("dedup_key"),
        F.lit(alert_type).alias("alert_type"),
        F.lit("operational").alias("severity"),
        F.when(F.lit(active), "open").otherwise("resolved").alias("status"),
        (F.col(at) if isinstance(at, str) else at).alias("emitted_at"),
        F.to_json(F.struct("*")).alias("details"),
    )
    if commit.has(OPERATIONAL_ALERTS_TABLE):
        existing = keyed.read_matching_rows(
            commit, OPERATIONAL_ALERTS_TABLE, alerts, ["dedup_key"]
        )
        alerts = alerts.join(
            existing.selectExpr("dedup_key", "emitted_at AS first_emitted_at"),
            "dedup_key",
            "left",
        )
    else:
        alerts = alerts.withColumn("first_emitted_at", F.lit(None).cast("timestamp"))
    open_or_existing = alerts.where("status = 'open' OR first_emitted_at IS NOT NULL")
    upsert_rows = open_or_existing.withColumn(
        "emitted_at", F.coalesce("first_emitted_at", "emitted_at")
    ).drop("first_emitted_at")
    keyed.upsert(commit, OPERATIONAL_ALERTS_TABLE, upsert_rows, ["dedup_key"])
