"""Streaming alerts for warnings and errors, likely COVID-19 cases and abnormal reject rates."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions import clock
from wardline.functions.probabilities import COVID_ALERT_THRESHOLD
from wardline.jobs import incidents
from wardline.jobs.alerts import (
    ALERTS_TABLE,
    LOOK_BACK,
    filter_alert_events,
    merge_events,
    upsert_operational_alerts,
)
from wardline.jobs.decisions import SCORE_ORDER, with_image_decision
from wardline.operators.groups import first_per_key
from wardline.operators.validation import validate
from wardline.rules.rulebook import EntityRules
from wardline.sources import keyed
from wardline.sources.store import Commit, Store
from wardline.streaming.runner import (
    deduplicate_stream,
    start_upsert_stream,
    materialize_batch,
    start,
)
from wardline.streaming.throttle import throttle_stream
from wardline.vocabulary import ROW_KEY

FAULT_COUNTS_TABLE = "fault_counts"
CLINICAL_ALERTS_TABLE = "clinical_alerts"
NOTIFICATIONS_TABLE = "notification_log"
THROTTLED_TABLE = "throttled_alerts"
REJECT_RATES_TABLE = "reject_rates"

SCAN_INTERVAL = timedelta(seconds=30)
WATERMARK_DELAY = timedelta(hours=2)
REJECT_RATE_THRESHOLD = 0.25


def upsert_alerts(
    store: Store, events: DataFrame, every: timedelta | None = SCAN_INTERVAL
) -> StreamingQuery:
    """Upsert incoming warnings and errors into the alerts table and record each micro-batch's totals.

    Triggers every 30 seconds by default. With ``every=None``, processes the available data and stops.
    """
    return start(filter_alert_events(events), store, ALERTS_TABLE, merge_events, every)


def throttle_alerts(
    store: Store,
    events: DataFrame,
    every: timedelta | None = None,
    period: timedelta = LOOK_BACK,
    lateness: timedelta = WATERMARK_DELAY,
    now: datetime | None = None,
) -> StreamingQuery:
    """Throttle notifications to one per ``period`` for each event type and run, without keeping event history.

    State only holds faults from the last ``lateness``, and events that arrive later than that are not counted;
    ``follow_incidents`` handles those exactly. A notification suppressed by a late event is marked ``withdrawn``.
    """
    changes = throttle_stream(
        incidents.fault_events(events),
        incidents.FAULT_KEY,
        "ts",
        "event_id",
        period,
        lateness,
        now,
    )
    return start_upsert_stream(changes, store, THROTTLED_TABLE, ["event_id"], every)


def follow_incidents(
    store: Store,
    events: DataFrame,
    every: timedelta | None = None,
    period: timedelta = LOOK_BACK,
    now: datetime | None = None,
) -> StreamingQuery:
    """Update incident notifications as of ``now``, which defaults to each micro-batch's processing time.

    Inactive incidents close by that time rather than event time, so a future-dated event cannot close them early.
    With ``every``, a rate source also triggers micro-batches while no events arrive. Spark checkpoints it as a second
    source, so for a given store this query must run either always with ``every`` or always without it.
    """

    def get_current_time() -> datetime:
        return now or datetime.now(UTC)

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        incidents.update_incidents(
            commit, materialize_batch(batch, store), get_current_time(), period
        )

    faults = incidents.fault_events(events)
    if every:
        ticks = (
            events.sparkSession.readStream.format("rate")
            .load()
            .where("value < 0")
            .select()
        )
        faults = faults.unionByName(ticks, allowMissingColumns=True)
    else:
        # No batch runs without new events, so close incidents up front. An event that extends one reopens it.
        store.transact(
            lambda commit: incidents.close_inactive_incidents(
                commit, get_current_time()
            )
        )
    return start(faults, store, incidents.NOTIFICATIONS_TABLE, process_batch, every)


def count_faults(
    store: Store, events: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Count warnings and errors in 30-second tumbling windows, for ``sliding_window_counts`` to roll up.

    Counts are additive, so each micro-batch appends its own. The query is stateless, and a late event just adds a row.
    """

    def append_counts(commit: Commit, batch: DataFrame) -> None:
        level_counts = (
            F.count_if(F.col("level") == level).alias(f"{level}s")
            for level in ("warning", "error")
        )
        counts = batch.groupBy(
            F.window("ts", clock.to_interval_string(SCAN_INTERVAL))
        ).agg(*level_counts)
        commit.append(
            FAULT_COUNTS_TABLE, counts.select("window.start", "warnings", "errors")
        )

    return start(
        filter_alert_events(events).select("ts", "level"),
        store,
        FAULT_COUNTS_TABLE,
        append_counts,
        every,
    )


def sliding_window_counts(store: Store, look_back: timedelta = LOOK_BACK) -> DataFrame:
    """Sum warnings and errors per sliding window, expanding pre-aggregated counts rather than individual events."""
    if look_back % SCAN_INTERVAL:
        raise ValueError(f"the look-back must be a multiple of {SCAN_INTERVAL}")
    window = F.window(
        "start",
        clock.to_interval_string(look_back),
        clock.to_interval_string(SCAN_INTERVAL),
    )
    sums = (
        store.read(FAULT_COUNTS_TABLE)
        .groupBy(window)
        .agg(*(F.sum(c).alias(c) for c in ("warnings", "errors")))
    )
    return sums.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "warnings", "errors"
    )


def alert_on_covid(
    store: Store,
    image_scores: DataFrame,
    every: timedelta | None = None,
    threshold: float = COVID_ALERT_THRESHOLD,
) -> StreamingQuery:
    """Upsert one clinical alert per patient and UTC day with a high-confidence COVID-19 prediction, notifying once.

    Images without a patient ID are keyed by their radiograph ID.
    """
    subject = F.coalesce(
        "patient_pseudo_id", F.concat(F.lit("radiograph-"), "radiograph_id")
    )
    dedup_key = F.concat_ws(
        ":", F.lit("covid_high_confidence"), subject, clock.utc_date("ingested_at")
    )
    high_confidence = (
        with_image_decision(image_scores, threshold)
        .where("triggers_covid_alert")
        .select(
            dedup_key.alias("dedup_key"),
            "patient_pseudo_id",
            *SCORE_ORDER,
            "radiograph_id",
            "p_covid",
        )
    )
    aggregates = [
        F.count("*").alias("predictions"),
        F.max("p_covid").alias("max_p_covid"),
    ]
    alerts = (
        first_per_key(high_confidence, ["dedup_key"], SCORE_ORDER, *aggregates)
        .withColumnRenamed("ingested_at", "emitted_at")
        .withColumns({"severity": F.lit("clinical"), "status": F.lit("new")})
        .drop("p_covid")
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        upserted = keyed.upsert(commit, CLINICAL_ALERTS_TABLE, batch, ["dedup_key"])
        notifications = upserted.selectExpr(
            "dedup_key", "severity", "current_timestamp() AS notified_at"
        )
        keyed.append_new(
            commit,
            NOTIFICATIONS_TABLE,
            notifications,
            ["dedup_key"],
            **keyed.bucketed_layout(commit, "dedup_key"),
        )

    return start(alerts, store, CLINICAL_ALERTS_TABLE, process_batch, every)


def alert_on_reject_rate(
    store: Store,
    rows: DataFrame,
    rules: EntityRules,
    every: timedelta | None = None,
    horizon: timedelta | None = None,
    window: timedelta = timedelta(hours=1),
    threshold: float = REJECT_RATE_THRESHOLD,
) -> StreamingQuery:
    """Validate incoming staged rows and keep an alert open for each window whose reject rate exceeds ``threshold``.

    If later rows bring a window's rate back down, its alert is resolved.
    """
    validated = validate(rows, rules).select(*ROW_KEY, "received_at", "is_valid")
    rates = (
        deduplicate_stream(validated, ROW_KEY, "received_at", horizon)
        .groupBy(F.window("received_at", clock.to_interval_string(window)))
        .agg(
            F.count("*").alias("rows_in"), F.expr("count_if(NOT is_valid) AS rejected")
        )
        .selectExpr(
            "window.start AS window_start",
            "rows_in",
            "rejected",
            "rejected / rows_in AS reject_rate",
        )
        .withColumn("alert", F.col("reject_rate") > threshold)
    )

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        upserted = keyed.upsert(commit, REJECT_RATES_TABLE, batch, ["window_start"])
        subject = clock.format_utc("window_start")
        upsert_operational_alerts(
            commit,
            upserted,
            "high_reject_rate",
            subject,
            at="window_start",
            active=F.col("alert"),
        )

    return start(rates, store, REJECT_RATES_TABLE, process_batch, every)
