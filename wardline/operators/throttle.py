"""Per-key event throttling: emit one event, then suppress further events until a period has elapsed.

Each emission depends on the previous one, so the rule is sequential. To avoid processing a hot key in a single task,
events are split into sorted slices. The only state a slice needs from earlier slices is the last emission of its
first key. Each candidate for a slice's last emission is linked to the last emission it would lead to in a later
slice, and pointer doubling over those links resolves every slice's initial state in a logarithmic number of joins.
"""

import sys
from collections.abc import Sequence
from datetime import timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.operators.ordering import SLICE, number_rows
from wardline.session import (
    materialize,
    pickle_modules_by_value,
    get_shuffle_partitions,
)

_NEVER = -(2**62)

# Ordered (slice id, last timestamp) pairs for a key whose events span multiple slices.
EmissionChain = list[tuple[int, int]]


def throttle(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    period: timedelta,
    slice_size: int = 2_000_000,
) -> DataFrame:
    """Return one row per emitted event, with its id, keys, ``emitted_at`` and the number of events ``suppressed``.

    ``last_seen_at`` and ``last_event_id`` refer to the last suppressed event, or to the emitted one if there is none.

    Events are ordered by ``time_col``, then ``id_col``. Suppressed events do not extend the suppression period. Slices
    are spread across all tasks, and each has at most ``slice_size`` distinct timestamps regardless of input size.
    """
    period_micros = clock.to_micros(period)
    if period_micros <= 0:
        raise ValueError(f"the period must be positive, not {period}")
    per_timestamp_df = df.groupBy(
        F.to_json(F.struct(*keys)).alias("key"), F.unix_micros(time_col).alias("at")
    ).agg(
        F.min(id_col).alias(id_col),
        F.max(id_col).alias("last_event_id"),
        F.count("*").alias("events"),
    )
    numbered_df, total = number_rows(per_timestamp_df, ["key", "at"], SLICE, after=-1)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sliced_df = numbered_df.withColumn(
        SLICE,
        F.expr(f"int({SLICE} div {min(slice_size, total // num_partitions + 1)})"),
    )
    prior_emissions = _last_emission_before_slices(sliced_df, period_micros)

    def assign_emissions(table: pa.Table) -> pa.Table:
        """Add ``emitted``: the row's own timestamp if emitted, otherwise that of the emission that suppresses it."""
        table = table.sort_by([("key", "ascending"), ("at", "ascending")])
        times = table["at"].to_numpy()
        key_codes = table["key"].combine_chunks().dictionary_encode().indices.to_numpy()
        prior_emission = prior_emissions.get(table[SLICE][0].as_py(), _NEVER)
        first_unsuppressed = int(
            np.searchsorted(times[key_codes == 0], prior_emission + period_micros)
        )
        is_emitted = _mark_visited(
            _next_unsuppressed_indexes(times, period_micros, key_codes),
            first_unsuppressed,
        )
        emissions = np.concatenate([[prior_emission], times[is_emitted]])
        return table.append_column(
            "emitted", pa.array(emissions[np.cumsum(is_emitted)])
        )

    slice_groups = sliced_df.repartition(num_partitions, SLICE).groupBy(SLICE)
    assigned_df = slice_groups.applyInArrow(
        assign_emissions, sliced_df.withColumn("emitted", F.col("at")).schema
    )
    return (
        assigned_df.groupBy("key", "emitted")
        .agg(
            F.min_by(id_col, "at").alias(id_col),
            F.max_by("last_event_id", "at").alias("last_event_id"),
            F.max("at").alias("last"),
            F.sum("events").alias("events"),
        )
        .withColumn("key", F.from_json("key", df.select(*keys).schema))
        .select(
            id_col,
            "key.*",
            F.timestamp_micros("emitted").alias("emitted_at"),
            F.timestamp_micros("last").alias("last_seen_at"),
            (F.col("events") - 1).alias("suppressed"),
            "last_event_id",
        )
    )


def _last_emission_before_slices(sliced_df: DataFrame, period: int) -> dict[int, int]:
    """Map each slice whose first key starts in an earlier slice to that key's last emission time before the slice."""
    slice_ends_df = sliced_df.groupBy("key", SLICE).agg(F.max("at").alias("end"))
    slice_counts_df = slice_ends_df.withColumn(
        "pieces", F.count("*").over(Window.partitionBy("key"))
    )
    # At most two rows per slice, since only its first and last keys can span multiple slices.
    spanning_df = materialize(slice_counts_df.where("pieces > 1"))
    spanning_rows = sorted(spanning_df.collect())
    if not spanning_rows:
        return {}
    chains = {
        key: [(row[SLICE], row.end) for row in rows]
        for key, rows in groupby(spanning_rows, lambda row: row.key)
    }
    links_df = _links(
        sliced_df.select("key", SLICE, "at").join(
            spanning_df, ["key", SLICE], "left_semi"
        ),
        chains,
        period,
    )

    # After n rounds of pointer doubling, ``reached_df`` holds the last emissions of up to 2**n slices per chain.
    reached_df = links_df.where(F.col("at") == _NEVER).select(
        "key", F.col("leads_to").alias("at")
    )
    for iteration in range((max(map(len, chains.values())) - 2).bit_length()):
        if iteration:
            next_hop_df = links_df.select(
                "key", F.col("at").alias("leads_to"), F.col("leads_to").alias("further")
            )
            two_hop_df = links_df.join(next_hop_df, ["key", "leads_to"]).select(
                "key", "at", F.col("further").alias("leads_to")
            )
            links_df = materialize(two_hop_df)
        successors_df = links_df.join(reached_df, ["key", "at"], "left_semi").select(
            "key", F.col("leads_to").alias("at")
        )
        reached_df = materialize(reached_df.unionByName(successors_df))

    # Collects at most one row per (key, slice) group.
    emissions = {
        key: [row.at for row in rows]
        for key, rows in groupby(sorted(reached_df.collect()), lambda row: row.key)
    }
    return {
        slice_id: emissions[key][
            np.searchsorted(emissions[key], previous_end, "right") - 1
        ]
        for key, chain in chains.items()
        for (_, previous_end), (slice_id, _) in zip(chain, chain[1:])
    }


def _links(
    sliced_df: DataFrame, chains: dict[str, EmissionChain], period: int
) -> DataFrame:
    """Link each candidate last emission per (key, slice) to the last emission in the slice where suppression ends."""

    def find_candidates(
        group_key: tuple[str, int], events_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        key, slice_id = group_key
        slice_ids, end_times = np.array(chains[key]).T
        times = events_pdf["at"].to_numpy()
        times = times[
            (times + period > times.max()) & (times + period <= end_times[-1])
        ]
        if slice_id == slice_ids[0]:
            times = np.append(times, _NEVER)
        return pd.DataFrame(
            {
                "key": key,
                SLICE: slice_ids[np.searchsorted(end_times, times + period)],
                "at": times,
            }
        )

    def resolve_links(
        candidates_pdf: pd.DataFrame, events_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        times = np.sort(events_pdf["at"].to_numpy())
        next_indexes = _next_unsuppressed_indexes(times, period)
        last_indexes = np.where(
            next_indexes < len(times), next_indexes, np.arange(len(times))
        )
        for _ in range(len(times).bit_length()):
            last_indexes = last_indexes[last_indexes]
        start_indexes = np.searchsorted(times, candidates_pdf["at"].to_numpy() + period)
        return candidates_pdf[["key", "at"]].assign(
            leads_to=times[last_indexes[start_indexes]]
        )

    candidates_df = sliced_df.groupBy("key", SLICE).applyInPandas(
        find_candidates, f"key string, {SLICE} int, at bigint"
    )
    cogrouped = candidates_df.groupBy("key", SLICE).cogroup(
        sliced_df.groupBy("key", SLICE)
    )
    return materialize(
        cogrouped.applyInPandas(resolve_links, "key string, at bigint, leads_to bigint")
    )


def _next_unsuppressed_indexes(
    times: np.ndarray, period: int, key_codes: np.ndarray | None = None
) -> np.ndarray:
    """For each sorted timestamp, return the index of the next one that it would not suppress."""
    # Cap gaps at the period and treat a key change as a full period, so all keys share one monotonic timeline.
    gaps = np.minimum(np.diff(times, prepend=times[:1]), period)
    if key_codes is not None:
        gaps[np.diff(key_codes, prepend=0) != 0] = period
    timeline = np.cumsum(gaps)
    return np.searchsorted(timeline, timeline + period)


def _mark_visited(next_indexes: np.ndarray, start: int) -> np.ndarray:
    """Return a boolean mask of the indexes reached by following ``next_indexes`` from ``start``."""
    visited = np.zeros(len(next_indexes), bool)
    successors = next_indexes.tolist()
    index = start
    while index < len(successors):
        visited[index] = True
        index = successors[index]
    return visited


pickle_modules_by_value(sys.modules[__name__])
