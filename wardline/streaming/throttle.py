"""Streaming equivalent of ``operators.throttle`` with bounded state.

Each key's state holds its event timestamps from the last finalized emission onward, i.e. the last emission at or before
the watermark. An event-time timeout evicts the state once the key's last event is a full period behind the watermark.
"""

import sys
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardline.functions import clock
from wardline.session import pickle_modules_by_value

_CHANGE_COLUMNS = ["key", "id", "emitted", "last", "suppressed", "withdrawn"]
_CHANGE_SCHEMA = (
    "key string, id long, emitted long, last long, suppressed long, withdrawn boolean"
)


def throttle_stream(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id: str,
    period: timedelta,
    allowed_lateness: timedelta,
    now: datetime | None = None,
) -> DataFrame:
    """Throttle events and return a changelog of emissions: ID, keys, ``emitted_at``, ``last_seen_at``, ``suppressed``.

    An event is emitted in the batch in which it arrives. If an earlier event arrives later and suppresses it, it is
    retracted with ``withdrawn`` set. Applying the changes by ID matches the batch result, regardless of arrival order,
    for events at most ``allowed_lateness`` older than the latest event of previous batches. Spark drops older events
    and counts them in the query progress. For watermarking, event times are capped at ``now`` (default: current time).
    All of a key's events in a batch are processed by a single task, so limit the batch size.
    """
    if period <= timedelta(0):
        raise ValueError(f"the period must be positive, not {period}")
    current_time = F.current_timestamp() if now is None else F.lit(now)
    # Spark's watermark starts at the Unix epoch and has millisecond precision.
    clamped_time = F.greatest(
        F.least(F.col(time_col), current_time), F.timestamp_seconds(F.lit(1))
    ).alias("progress")
    projected_df = events.select(
        F.to_json(F.struct(*keys)).alias("key"),
        F.unix_micros(time_col).alias("at"),
        event_id,
        clamped_time,
    )
    watermarked_df = projected_df.withWatermark(
        "progress",
        clock.to_interval_string(allowed_lateness + timedelta(milliseconds=1)),
    )
    changes = watermarked_df.groupBy("key").applyInPandasWithState(
        partial(_update_throttle_state, clock.to_micros(period), event_id),
        _CHANGE_SCHEMA,
        "instants binary",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return changes.withColumn(
        "key", F.from_json("key", events.select(*keys).schema)
    ).select(
        F.col("id").alias(event_id),
        "key.*",
        F.timestamp_micros("emitted").alias("emitted_at"),
        F.timestamp_micros("last").alias("last_seen_at"),
        "suppressed",
        "withdrawn",
    )


def _update_throttle_state(
    period: int,
    event_id: str,
    key: tuple[Any],
    arrivals: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge a key's new events into its state and yield the changes. State rows are (timestamp, min ID, count)."""
    if state.hasTimedOut:
        state.remove()
        return
    state_rows = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
        -1, 3
    )
    old_emissions = _compute_emissions(state_rows, period)
    new_rows = [
        np.column_stack([pdf["at"], pdf[event_id], np.ones(len(pdf), np.int64)])
        for pdf in arrivals
    ]
    state_rows = _aggregate_by_timestamp(np.concatenate([state_rows, *new_rows]))
    new_emissions = _compute_emissions(state_rows, period)

    watermark_ms = state.getCurrentWatermarkMs()
    cutoff = max(
        (
            emitted_at
            for emitted_at, *_ in new_emissions.values()
            if emitted_at <= 1000 * watermark_ms
        ),
        default=state_rows[0, 0],
    )
    state.update((state_rows[state_rows[:, 0] >= cutoff].tobytes(),))
    state.setTimeoutTimestamp(
        max(int(state_rows[-1, 0] + period) // 1000, watermark_ms) + 1
    )

    changes = [
        (id_, *emission, False)
        for id_, emission in new_emissions.items()
        if old_emissions.get(id_) != emission
    ]
    changes += [
        (id_, *emission, True)
        for id_, emission in old_emissions.items()
        if id_ not in new_emissions
    ]
    yield pd.DataFrame([(*key, *change) for change in changes], columns=_CHANGE_COLUMNS)


def _aggregate_by_timestamp(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort([rows[:, 1], rows[:, 0]])]
    timestamps, first_indices = np.unique(rows[:, 0], return_index=True)
    return np.column_stack(
        [timestamps, rows[first_indices, 1], np.add.reduceat(rows[:, 2], first_indices)]
    )


def _compute_emissions(
    state_rows: np.ndarray, period: int
) -> dict[int, tuple[int, int, int]]:
    """Map each emitted event's ID to (its timestamp, last timestamp in its period, suppressed event count)."""
    (timestamps, ids, counts), emissions, start = (
        np.ascontiguousarray(state_rows.T),
        {},
        0,
    )
    while start < len(timestamps):
        stop = int(np.searchsorted(timestamps, timestamps[start] + period))
        emissions[int(ids[start])] = (
            int(timestamps[start]),
            int(timestamps[stop - 1]),
            int(counts[start:stop].sum()) - 1,
        )
        start = stop
    return emissions


pickle_modules_by_value(sys.modules[__name__])
