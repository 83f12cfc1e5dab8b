"""Log line and error counts per service and window, published once final, with late lines recorded as corrections.

A watermarked window aggregation in append mode signals when no more on-time lines can arrive. Its state is bounded to
one row per open window. A line may be collected again days later, so lines are deduplicated by digest against a
date-partitioned table. Each batch reads only the partitions for its own dates.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.functions import clock
from wardline.functions.json_text import parse_json_object
from wardline.operators.meter import RowMetrics
from wardline.sources import keyed, logs, upkeep
from wardline.sources.store import Commit, Store
from wardline.streaming.runner import materialize_batch, start

FINALIZED_WINDOWS_TABLE = "service_windows"
CORRECTIONS_TABLE = "service_corrections"
COUNTED_LINES_TABLE = "counted_lines"

ERROR_LEVELS = ("ERROR", "CRITICAL")

_WINDOW_KEYS = ["window_start", "service_name"]
_COUNT_COLUMNS = ("lines", "errors", "correction_lines", "correction_errors")
# Store keys for the end of the last finalized window (in microseconds) and the window config it was computed with.
_SETTLED_UNTIL = "service_windows_settled_until"
_SCHEDULE = "service_windows_schedule"


@dataclass(frozen=True)
class WindowConfig:
    """The ``window`` duration and the maximum delay between logging and collection for a line to be on time."""

    window: timedelta = timedelta(hours=1)
    max_delay: timedelta = logs.MAX_DELAY

    def __post_init__(self) -> None:
        if self.window <= timedelta(0) or self.max_delay < timedelta(0):
            raise ValueError(
                "the window must be positive, and the delay must not be negative"
            )

    def is_punctual(self) -> Column:
        """Return whether a line's collection delay is between zero and ``max_delay``, inclusive."""
        return clock.micros_between("logged_at", "collected_at").between(
            0, clock.to_micros(self.max_delay)
        )

    def window_start(self) -> Column:
        """Return the start of the window containing ``logged_at``."""
        micros = F.unix_micros("logged_at")
        return F.timestamp_micros(
            micros - F.pmod(micros, F.lit(clock.to_micros(self.window)))
        )


def publish_error_rates(
    store: Store,
    lines: DataFrame,
    every: timedelta | None = None,
    schedule: WindowConfig = WindowConfig(),
    project: str = logs.PROJECT,
) -> StreamingQuery:
    """Count the project's log lines and errors per service and window. Lines are expected in collection order.

    A finalized window is appended once and never updated. A line is recorded as a correction if it was collected too
    late or too early, or if it arrives out of order after its window was finalized.
    """
    project_lines = lines.where(F.col("compose_project") == project)
    level = parse_json_object("line", "level string")["level"]
    parsed_lines = project_lines.select(
        logs.line_digest().alias("digest"),
        F.coalesce("compose_service", F.lit("unknown")).alias("service_name"),
        "logged_at",
        "collected_at",
        F.coalesce(level.isin(*ERROR_LEVELS), F.lit(False)).alias("is_error"),
    )
    # On-time lines have logged_at <= collected_at, so a service's clock skew cannot advance the watermark early.
    on_time_lines = project_lines.where(schedule.is_punctual()).withWatermark(
        "logged_at", clock.to_interval_string(schedule.max_delay)
    )
    closed_windows = on_time_lines.groupBy(
        F.window("logged_at", clock.to_interval_string(schedule.window))
    ).count()
    combined_df = parsed_lines.unionByName(
        closed_windows.select(F.unix_micros("window.end").alias("ended")),
        allowMissingColumns=True,
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        metrics = RowMetrics(lines="count(digest)", ended="max(ended)")
        batch_df = materialize_batch(metrics.on(batch_df), store)
        _check_window_config(commit, schedule)
        if metrics["lines"] or not commit.has(COUNTED_LINES_TABLE):
            _ingest_log_lines(
                commit, batch_df.where("digest IS NOT NULL").drop("ended"), schedule
            )
        if metrics["ended"] is not None:
            _finalize_windows(commit, until=metrics["ended"])

    return start(
        combined_df, store, FINALIZED_WINDOWS_TABLE, process_batch, every, mode="append"
    )


def finish(store: Store) -> None:
    """Finalize all open windows once the input has ended. Later lines for those windows become corrections."""

    def finalize_open_windows(commit: Commit) -> None:
        if commit.has(COUNTED_LINES_TABLE):
            last_window_start = (
                _read_pending_lines(commit, until=None)
                .agg(F.max(F.unix_micros("window_start")))
                .first()[0]
            )
            if last_window_start is not None:
                _finalize_windows(
                    commit, until=last_window_start + commit.value(_SCHEDULE)["window"]
                )

    store.transact(finalize_open_windows)


def error_rates(store: Store) -> DataFrame:
    """Return finalized counts, corrections to date and their combined ``error_rate`` per window and service."""
    counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    df = store.spark.createDataFrame(
        [], f"window_start timestamp, service_name string, {counts_schema}"
    ).limit(0)
    for table in filter(store.has, (FINALIZED_WINDOWS_TABLE, CORRECTIONS_TABLE)):
        df = df.unionByName(store.read(table), allowMissingColumns=True)
    totals = df.groupBy(*_WINDOW_KEYS).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn(
        "error_rate",
        F.expr("(errors + correction_errors) / (lines + correction_lines)"),
    )


def _check_window_config(commit: Commit, schedule: WindowConfig) -> None:
    durations = {
        name: clock.to_micros(duration) for name, duration in vars(schedule).items()
    }
    if commit.value(_SCHEDULE, durations) != durations:
        raise ValueError("the store's windows were counted on another schedule")
    commit.set(_SCHEDULE, durations)


def _ingest_log_lines(
    commit: Commit, batch_df: DataFrame, schedule: WindowConfig
) -> None:
    """Deduplicate and store new lines, recording corrections for those not on time or in a finalized window."""
    grouped_lines = batch_df.groupBy("digest", "service_name", "logged_at", "is_error")
    unique_lines = grouped_lines.agg(F.min("collected_at").alias("collected_at"))
    is_window_open = clock.in_half_open_range(
        F.col("logged_at"), _micros_to_datetime(commit.value(_SETTLED_UNTIL)), None
    )
    new_lines = keyed.unseen(
        commit, COUNTED_LINES_TABLE, unique_lines, ["digest", "logged_at"]
    ).withColumns(
        {
            "window_start": schedule.window_start(),
            "is_correction": ~(schedule.is_punctual() & is_window_open),
        }
    )
    written_lines = commit.append(COUNTED_LINES_TABLE, new_lines, dated_by="logged_at")
    commit.append(
        CORRECTIONS_TABLE,
        _count_by_window(written_lines.where("is_correction"), "correction_"),
    )


def _finalize_windows(commit: Commit, until: int) -> None:
    if until > commit.value(_SETTLED_UNTIL, until - 1):
        commit.rely_on(COUNTED_LINES_TABLE)
        commit.append(
            FINALIZED_WINDOWS_TABLE,
            _count_by_window(_read_pending_lines(commit, until)),
        )
        commit.set(_SETTLED_UNTIL, until)


def _read_pending_lines(commit: Commit, until: int | None) -> DataFrame:
    lines = upkeep.read_between(
        commit,
        COUNTED_LINES_TABLE,
        _micros_to_datetime(commit.value(_SETTLED_UNTIL)),
        _micros_to_datetime(until),
    )
    return lines.where("NOT is_correction")


def _count_by_window(lines: DataFrame, prefix: str = "") -> DataFrame:
    count_aggs = F.count("*").alias(f"{prefix}lines"), F.count_if("is_error").alias(
        f"{prefix}errors"
    )
    return lines.groupBy(*_WINDOW_KEYS).agg(*count_aggs)


def _micros_to_datetime(micros: int | None) -> datetime | None:
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )
