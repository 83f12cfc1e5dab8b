"""Gap-free ID sequences shared by concurrent writers.

A writer first assigns 1-based row numbers to its rows. It then reserves that many IDs in a short, metadata-only
transaction and writes its rows while other writers reserve subsequent IDs. Committing the rows also deletes the
reservation. IDs from a failed load are reused before new ones are allocated, so gaps are eventually filled.
"""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordering import number_rows
from wardline.sources.store import Commit, ConcurrentCommitError, Store
from wardline.sources.tables import (
    ADMISSIONS_TABLE,
    IMAGE_SCORES_TABLE,
    PATIENTS_TABLE,
    SCORES_TABLE,
)

# If a writer dies and its load is not retried, any other load can reuse its reserved IDs after this period.
RESERVATION_TTL = timedelta(hours=24)

# Contiguous ID ranges as [start, length] pairs, in ascending order.
IdRanges = list[list[int]]


@dataclass(frozen=True)
class IdAllocation:
    """The IDs allocated to one load from one sequence."""

    runs: IdRanges

    def of(self, row_number: Column) -> Column:
        """Map a 1-based row number to its allocated ID. IDs increase with the row number."""
        id_col, offset = F.lit(None).cast("long"), 0
        for start, length in self.runs:
            id_col = F.when(
                row_number > offset, row_number + (start - offset - 1)
            ).otherwise(id_col)
            offset += length
        return id_col


@dataclass(frozen=True)
class IdSequence:
    """The ID sequence for one table. ``number`` is the SQL expression that extracts a stored row's numeric ID."""

    table: str
    number: str

    def assign(
        self, commit: Commit, df: DataFrame, order_by: Sequence[str], id_column: str
    ) -> DataFrame:
        """Assign the next available IDs in the given order. The first row identifies the load for ``reserve_ids``."""
        numbered_df, row_count = number_rows(df, order_by, id_column)
        first_row = (
            numbered_df.where(F.col(id_column) == 1)
            .select(F.hex(F.xxhash64(*order_by)))
            .first()
        )
        (allocation,) = reserve_ids(
            commit, row_count, [self], load=first_row and first_row[0]
        )
        return numbered_df.withColumn(id_column, allocation.of(F.col(id_column)))

    def last(self, commit: Commit) -> int:
        """Store and return the highest allocated ID, falling back to the table's maximum if there is no counter."""
        last_id = commit.value(self._counter)
        if last_id is None and commit.has(self.table):
            last_id = (
                commit.read(self.table).selectExpr(f"max({self.number})").first()[0]
            )
        commit.set(self._counter, last_id or 0)
        return last_id or 0

    def continue_after(self, commit: Commit, df: DataFrame) -> None:
        """Advance the sequence past rows inserted with explicit IDs. Acquires the commit lock.

        Reservations that overlap their ID range are revoked, so the affected loads rewrite their rows with new IDs.
        """
        min_id, max_id = df.selectExpr(
            f"min({self.number})", f"max({self.number})"
        ).first()
        commit.take_turn()
        if max_id is None:
            return
        for key, reservation in commit.values(self._claims).items():
            if any(
                start <= max_id and min_id < start + length
                for start, length in reservation["runs"]
            ):
                commit.set(key, None)
        if commit.value(self._counter, max_id) < max_id:
            commit.set(self._counter, max_id)

    def _take(self, commit: Commit, count: int, load: str | None) -> IdRanges:
        """Allocate ``count`` IDs, first reusing those from expired reservations and earlier attempts of this load."""
        reusable_ranges = []
        for key, reservation in commit.values(self._claims).items():
            if reservation["until"] < time.time() or (
                load is not None and reservation["load"] == load
            ):
                reusable_ranges += reservation["runs"]
                commit.set(key, None)
        allocated_ranges, remaining_ranges = [], []
        for start, length in sorted(reusable_ranges):
            used = min(length, count)
            count -= used
            allocated_ranges += [[start, used]] if used else []
            remaining_ranges += [[start + used, length - used]] if used < length else []
        if remaining_ranges:
            self._claim(commit, remaining_ranges, load=None, until=0)
        last_id = self.last(commit)
        commit.set(self._counter, last_id + count)
        return [*allocated_ranges, [last_id + 1, count]] if count else allocated_ranges

    def _claim(
        self, commit: Commit, ranges: IdRanges, load: str | None, until: float
    ) -> str:
        key = f"{self._claims}{uuid.uuid4()}"
        commit.set(key, {"runs": ranges, "load": load, "until": until})
        return key

    @property
    def _counter(self) -> str:
        return f"last_number:{self.table}"

    @property
    def _claims(self) -> str:
        return f"claim:{self.table}:"


PATIENT_IDS = IdSequence(
    PATIENTS_TABLE,
    r"try_cast(regexp_extract(pseudo_id, r'\APAT-([0-9]{1,18})\z') AS bigint)",
)
ADMISSION_IDS = IdSequence(ADMISSIONS_TABLE, "admission_id")
SCORE_IDS = IdSequence(SCORES_TABLE, "score_id")
IMAGE_SCORE_IDS = IdSequence(IMAGE_SCORES_TABLE, "score_id")


def reserve_ids(
    commit: Commit, count: int, sequences: Sequence[IdSequence], load: str | None = None
) -> list[IdAllocation]:
    """Reserve ``count`` IDs from each sequence for the rows this commit will write.

    ``load`` is an identifier that is stable across retries, letting a retry take over a killed attempt's reservation.
    If that attempt is in fact still running, its commit is rejected, so an ID is never used twice.
    """
    if not count:
        return [IdAllocation([]) for _ in sequences]
    if commit.has_turn:
        return [IdAllocation(seq._take(commit, count, load)) for seq in sequences]

    def create_reservations(txn: Commit) -> dict[str, IdAllocation]:
        txn.take_turn()
        expires_at = time.time() + RESERVATION_TTL.total_seconds()
        ranges_by_seq = {seq: seq._take(txn, count, load) for seq in sequences}
        return {
            seq._claim(txn, ranges, load, expires_at): IdAllocation(ranges)
            for seq, ranges in ranges_by_seq.items()
        }

    reservations = commit.store.transact(create_reservations)
    commit.at_exit.callback(
        partial(_release_reservations, commit.store, list(reservations))
    )
    commit.catch_up()
    for key in reservations:
        if commit.value(key) is None:
            raise ConcurrentCommitError(f"another writer took over {key}")
        commit.set(key, None)
    return list(reservations.values())


def pseudo_id(numeric_id: Column) -> Column:
    """Format an ID with the ``PAT-`` prefix, zero-padded to at least six digits and never truncated."""
    digits = numeric_id.cast("string")
    return F.concat(
        F.lit("PAT-"), F.lpad(digits, F.greatest(F.length(digits), F.lit(6)), "0")
    )


def _release_reservations(store: Store, claims: Sequence[str]) -> None:
    """Expire any of the given reservations left behind by a failed commit."""

    def expire_reservations(commit: Commit) -> None:
        for key in claims:
            if reservation := commit.value(key):
                commit.set(key, reservation | {"until": 0})

    store.transact(expire_reservations)
