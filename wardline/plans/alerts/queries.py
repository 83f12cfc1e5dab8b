"""Alerts derived from events, image scores and reject rates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.jobs import alerts, incidents
from wardline.jobs.alerts import LOOK_BACK
from wardline.plans.common import (
    AS_OF,
    run_available_now,
    run_available_now_ordered,
    open_or_create_store,
)
from wardline.rules.rulebook import load_rules
from wardline.sources.tables import read_table
from wardline.streaming import alerts as streams


def alert_upsert_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream warning and error events and upsert one open alert per deduplication key."""
    store = run_available_now(
        streams.upsert_alerts,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "system_events",
    )
    return store.read(alerts.ALERTS_TABLE).select(
        "dedup_key",
        "status",
        "severity",
        "source_event_id",
        "source_event",
        "source_service",
        "correlation_id",
        "first_seen_at",
        "message",
        "payload",
        "last_seen_at",
        "last_message",
        "last_payload",
    )


def alert_scan_merge(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    look_back: timedelta = LOOK_BACK,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge recent warnings and errors into the alerts built from earlier events, and return the upserted alerts."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    events_df = read_table(spark, data_dir, "system_events")
    with store.commit() as commit:
        alerts.merge_events(
            commit, events_df.where(F.col("ts") < F.lit(now - look_back))
        )
    return alerts.scan_recent(store, events_df, now, look_back).alerts.select(
        "dedup_key",
        "inserted",
        "events_scanned",
        "existing_hits",
        "source_event_id",
        "message",
        "last_seen_at",
        "last_message",
    )


def alert_lookback_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream events and count warnings and errors in 10-minute windows that slide every 30 seconds."""
    store = run_available_now(
        streams.count_faults,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "system_events",
    )
    return streams.sliding_window_counts(store)


def alert_window_dedup(
    spark: SparkSession, data_dir: str, period: timedelta = LOOK_BACK
) -> DataFrame:
    """Return notifications throttled so that an ongoing fault is reported at most once per ``period``."""
    return alerts.build_throttled_notifications(
        read_table(spark, data_dir, "system_events"), period
    )


def alert_window_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = LOOK_BACK,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Stream events and emit one notification per fault and period, using state that expires after inactivity."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    sort_cols = ["ts", "event_id"]
    run_available_now_ordered(
        streams.throttle_alerts,
        store,
        data_dir,
        "system_events",
        sort_cols,
        period=period,
        now=now,
    )
    return store.read(streams.THROTTLED_TABLE).where("NOT withdrawn").drop("withdrawn")


def alert_incident_stream(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = LOOK_BACK,
    now: datetime = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Group streamed events into incidents, and notify when each opens, while it is ongoing and when it closes."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    run_available_now(
        streams.follow_incidents,
        store,
        data_dir,
        "system_events",
        period=period,
        now=now,
    )
    return store.read(incidents.NOTIFICATIONS_TABLE).select(
        *incidents.NOTIFICATION_COLUMNS
    )


def top_alert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten event types that trigger the most alerts."""
    return alerts.get_top_alert_types(read_table(spark, data_dir, "system_events"))


def alert_search(
    spark: SparkSession,
    data_dir: str,
    severity: str | None = "error",
    page: int | None = None,
) -> DataFrame:
    """Return paginated alerts filtered by severity, most recently seen first."""
    results_df = alerts.search(
        alerts.aggregate_alerts(read_table(spark, data_dir, "system_events")),
        severity,
        page=page,
    )
    return results_df.select(
        "dedup_key",
        "source_event",
        "first_seen_at",
        "last_seen_at",
        "position",
        "page",
        "total",
    )


def service_outage_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Alert on each period in which a service or store failed its health checks for more than five minutes."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return alerts.alert_on_outages(store, read_table(spark, data_dir, "system_events"))


def covid_alert_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream image scores and raise one clinical alert per patient and day for high-confidence COVID-19 predictions."""
    store = run_available_now(
        streams.alert_on_covid,
        open_or_create_store(spark, data_dir, at=store_dir),
        data_dir,
        "radiograph_scores",
    )
    return store.read(streams.CLINICAL_ALERTS_TABLE).select(
        "dedup_key",
        "patient_pseudo_id",
        "score_id",
        "radiograph_id",
        "emitted_at",
        "predictions",
        "max_p_covid",
        "severity",
        "status",
    )


def reject_rate_alert_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the staged forms as a stream, and alert on each hour with an abnormal reject rate."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    run_available_now(
        streams.alert_on_reject_rate, store, data_dir, "intake_rows", rules=load_rules()
    )
    return store.read(streams.REJECT_RATES_TABLE)
