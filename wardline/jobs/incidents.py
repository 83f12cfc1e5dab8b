"""Track faults as incidents: notify when one opens, send reminders while it is active, and close it after inactivity.

A fault is one type of warning or error within one run. Its events are sessionized into incidents, using the period
as the inactivity gap. Notifications are derived solely from the events, so a late-arriving event simply corrects
them: it may shift a reminder, or merge two incidents and retract a close notification.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.jobs.alerts import LOOK_BACK, filter_alert_events
from wardline.operators.groups import latest_per_key
from wardline.operators.joins import salted_join
from wardline.operators.throttle import throttle
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed
from wardline.sources.store import Commit, Store

NOTIFICATIONS_TABLE = "incident_notifications"
LOG_TABLE = "incident_log"
# State tables: the id and timestamp of every event, and the close notifications that are not yet due.
HISTORY_TABLE = "fault_events"
PENDING_TABLE = "pending_closings"

FAULT_KEY = ["alert_type", "correlation_id"]
NOTIFICATION_COLUMNS = (
    "event_id",
    "kind",
    "incident_id",
    *FAULT_KEY,
    "notified_at",
    "events_so_far",
)

_PERIOD_STATE_KEY = "incident_period_micros"


def fault_events(events: DataFrame) -> DataFrame:
    """Select the fault key, id and timestamp of each warning and error. Supports streaming DataFrames."""
    return filter_alert_events(events).select(
        F.col("event").alias("alert_type"), "correlation_id", "event_id", "ts"
    )


def build_incident_notifications(
    faults: DataFrame, period: timedelta = LOOK_BACK
) -> DataFrame:
    """Build all notifications for the given ``fault_events``, with the triggering event's time as ``caused_at``.

    ``kind`` is ``opened`` for an incident's first event, ``reminder`` for each later event that passes the throttle,
    and ``closed`` one period after the last event. Window partitions hold at most one row per period, regardless of
    event volume.
    """
    throttled = throttle(faults, FAULT_KEY, "ts", "event_id", period)
    fault_window = Window.partitionBy(*FAULT_KEY).orderBy("emitted_at")
    gap_before = clock.micros_between(
        F.lag("last_seen_at").over(fault_window), "emitted_at"
    )
    gap_after = clock.micros_between(
        "last_seen_at", F.lead("emitted_at").over(fault_window)
    )
    opens, closes = (
        F.coalesce(gap >= clock.to_micros(period), F.lit(True))
        for gap in (gap_before, gap_after)
    )
    sessionized = throttled.withColumns({"opens": opens, "closes": closes}).withColumn(
        "incident_id",
        F.last(F.when(F.col("opens"), F.col("event_id")), ignorenulls=True).over(
            fault_window
        ),
    )
    running_count = F.sum(F.col("suppressed") + 1).over(
        Window.partitionBy(*FAULT_KEY, "incident_id").orderBy("emitted_at")
    )
    closed_at = (
        f"timestamp_micros(unix_micros(last_seen_at) + {clock.to_micros(period)})"
    )
    stack_sql = f"""stack(2,
        event_id, if(opens, 'opened', 'reminder'), emitted_at, emitted_at, seen - suppressed,
        last_event_id, if(closes, 'closed', NULL), last_seen_at, {closed_at}, seen
    ) AS (event_id, kind, caused_at, notified_at, events_so_far)"""
    return (
        sessionized.withColumn("seen", running_count)
        .selectExpr(*FAULT_KEY, "incident_id", stack_sql)
        .where("kind IS NOT NULL")
    )


def update_incidents(
    commit: Commit, faults: DataFrame, now: datetime, period: timedelta = LOOK_BACK
) -> None:
    """Process new, materialized ``fault_events`` and close the incidents that are inactive as of ``now``.

    Only the buckets of these faults are read, and each fault is replayed only from the last notification before its
    earliest new event. Notifications emitted for the first time are also appended to the log.
    """
    if commit.value(_PERIOD_STATE_KEY, clock.to_micros(period)) != clock.to_micros(
        period
    ):
        raise ValueError("the store's incidents were followed with another period")
    commit.set(_PERIOD_STATE_KEY, clock.to_micros(period))
    commit.rely_on(HISTORY_TABLE)
    if not commit.has(HISTORY_TABLE):
        _, notifications = run_concurrently(
            commit.spark,
            lambda: commit.append(
                HISTORY_TABLE, faults, **keyed.bucketed_layout(commit, *FAULT_KEY)
            ),
            lambda: materialize(build_incident_notifications(faults, period)),
        )
        _write_due_notifications(commit, notifications, now)
    elif faults.isEmpty():
        close_inactive_incidents(commit, now)
    else:
        commit.append(HISTORY_TABLE, faults)
        replay_points = materialize(_find_replay_points(commit, faults))
        pending = _filter_before_replay(commit.read(PENDING_TABLE), replay_points)
        _write_due_notifications(
            commit,
            materialize(
                _replay_notifications(commit, replay_points, period).unionByName(
                    pending
                )
            ),
            now,
            replay_points,
        )


def close_inactive_incidents(commit: Commit, now: datetime) -> None:
    """Emit the pending close notifications that are due by ``now``. No new events are required."""
    if (
        commit.has(PENDING_TABLE)
        and not commit.read(PENDING_TABLE).where(_is_due(now)).isEmpty()
    ):
        _write_due_notifications(commit, commit.read(PENDING_TABLE), now)


def find_notifications(store: Store, alert_type: str, correlation_id: str) -> DataFrame:
    """Look up the notifications for one fault, reading only its bucket."""
    notifications = keyed.lookup(
        store, NOTIFICATIONS_TABLE, alert_type=alert_type, correlation_id=correlation_id
    )
    return notifications.select(*NOTIFICATION_COLUMNS)


def _find_replay_points(commit: Commit, faults: DataFrame) -> DataFrame:
    """Return each fault's replay start time (``since``) and the incident that was open at that time, if any."""
    earliest = materialize(
        faults.groupBy(*FAULT_KEY).agg(F.min("ts").alias("earliest"))
    )
    stored = keyed.read_matching_rows(
        commit, NOTIFICATIONS_TABLE, earliest, FAULT_KEY
    ).join(earliest, FAULT_KEY)
    unaffected = stored.where("kind != 'closed' AND caused_at < earliest").drop(
        "earliest"
    )
    return earliest.join(
        latest_per_key(unaffected, FAULT_KEY, ["caused_at"]), FAULT_KEY, "left"
    ).selectExpr(
        *FAULT_KEY,
        "coalesce(caused_at, earliest) AS since",
        "event_id AS restart_id",
        "incident_id AS running_id",
        "events_so_far - 1 AS events_before",
    )


def _replay_notifications(
    commit: Commit, replay_points: DataFrame, period: timedelta
) -> DataFrame:
    """Recompute notifications from each replay point. An incident already open there keeps its id and event count."""
    history = commit.read(
        HISTORY_TABLE,
        keyed.find_folders_for_keys(commit, HISTORY_TABLE, replay_points, FAULT_KEY),
    )
    min_since = F.timestamp_micros(
        F.lit(replay_points.agg(F.min(F.unix_micros("since"))).first()[0])
    )
    join_key = F.to_json(F.struct(*FAULT_KEY)).alias("fault")
    recent = history.where(F.col("ts") >= min_since).select("*", join_key)
    affected = salted_join(
        recent, replay_points.select(join_key, "since"), "fault", ["event_id"]
    )
    notifications = build_incident_notifications(affected.where("ts >= since"), period)
    adjusted = notifications.join(replay_points, FAULT_KEY).withColumns(
        {
            "incident_id": F.expr(
                "if(incident_id = restart_id, running_id, incident_id)"
            ),
            "events_so_far": F.expr(
                "events_so_far + if(incident_id = restart_id, events_before, 0)"
            ),
        }
    )
    kind = F.expr("if(kind = 'opened' AND events_so_far > 1, 'reminder', kind)")
    return adjusted.withColumn("kind", kind).select(*notifications.columns)


def _filter_before_replay(
    notifications: DataFrame, replay_points: DataFrame
) -> DataFrame:
    joined = notifications.join(
        replay_points.select(*FAULT_KEY, "since"), FAULT_KEY, "left"
    )
    return joined.where("since IS NULL OR caused_at < since").drop("since")


def _write_due_notifications(
    commit: Commit,
    notifications: DataFrame,
    now: datetime,
    replay_points: DataFrame | None = None,
) -> None:
    """Upsert the due ``notifications``, replacing those from ``replay_points`` onward, and save the rest as pending."""
    current = due = notifications.where(_is_due(now))
    if commit.has(NOTIFICATIONS_TABLE):
        stored = keyed.read_matching_rows(commit, NOTIFICATIONS_TABLE, due, FAULT_KEY)
        current = due.unionByName(
            stored
            if replay_points is None
            else _filter_before_replay(stored, replay_points)
        )
    log_entries = due.select(*NOTIFICATION_COLUMNS, F.lit(now).alias("logged_at"))
    dedup_keys = [*FAULT_KEY, "event_id", "kind"]
    layout = keyed.bucketed_layout(commit, *FAULT_KEY)
    run_concurrently(
        commit.spark,
        lambda: keyed.upsert(commit, NOTIFICATIONS_TABLE, current, FAULT_KEY),
        lambda: keyed.append_new(commit, LOG_TABLE, log_entries, dedup_keys, **layout),
        lambda: commit.replace(PENDING_TABLE, notifications.where(~_is_due(now))),
    )


def _is_due(now: datetime) -> Column:
    return (F.col("kind") != "closed") | (F.col("notified_at") <= F.lit(now))
