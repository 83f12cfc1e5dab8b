"""Delete patients on request without leaving dangling references."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.jobs import events
from wardline.jobs.serials import ADMISSION_IDS, PATIENT_IDS, SCORE_IDS
from wardline.operators.groups import union_all
from wardline.operators.joins import is_broadcastable, salted_join
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed, upkeep
from wardline.sources.store import Commit, Store, Tables
from wardline.sources.tables import (
    ADMISSIONS_TABLE,
    EVENTS_TABLE,
    IMAGE_SCORES_TABLE,
    IMAGES_TABLE,
    PATIENTS_TABLE,
    SCORES_TABLE,
)

# The row counts a purge reports, mapped to their source tables.
PURGE_COUNTS = {
    "admissions_removed": ADMISSIONS_TABLE,
    "form_scores_removed": SCORES_TABLE,
    "radiographs_unlinked": IMAGES_TABLE,
    "radiograph_scores_unlinked": IMAGE_SCORES_TABLE,
}

# Column names used for the patient ID across tables.
_PATIENT_COLUMNS = ("pseudo_id", "paciente_pseudo_id", "patient_pseudo_id")


def purge_patients(store: Store, requests: DataFrame, now: datetime) -> DataFrame:
    """Delete the requested patients. Each request has a ``pseudo_id`` and an ``authorised`` flag allowing a purge.

    A patient without admissions or radiographs is ``deleted``. Any other is ``purged`` if at least one request is
    authorised, and ``blocked`` otherwise. Deletion cascades to every table in the store, including derived tables;
    only radiographs and rows referencing them are retained, with a null patient ID. Everything is written in one
    commit, with one event per patient, and IDs of deleted rows are never reused. The old files are then listed by
    ``upkeep.find_unreferenced_folders``. Exported sheets, raw web forms and event payloads are not purged.

    Returns each requested patient that existed in the store, with the ``outcome`` and the ``PURGE_COUNTS``.
    """
    unique_requests = requests.groupBy("pseudo_id").agg(
        F.bool_or("authorised").alias("authorised")
    )

    def purge(commit: Commit) -> DataFrame:
        references = _get_referencing_tables(commit)
        for table in references:
            commit.rely_on(table)
        outcomes = materialize(_resolve_purge_outcomes(commit, unique_requests))
        removed = outcomes.where("outcome != 'blocked'").select("pseudo_id")
        if not removed.isEmpty():
            for sequence in (PATIENT_IDS, ADMISSION_IDS, SCORE_IDS):
                sequence.last(commit)
            mark = partial(_flag_removed_rows, removed, is_broadcastable(removed))
            run_concurrently(
                commit.spark,
                *(
                    partial(_purge_from_table, commit, *ref, mark)
                    for ref in references.items()
                ),
            )
        _record_purge_events(commit, outcomes, now)
        return outcomes

    return store.transact(purge)


def count_rows_per_patient(tables: Tables, **tables_by_alias: str) -> DataFrame:
    """Count rows per ``pseudo_id`` in each of the given tables. A missing table counts as zero."""
    id_columns = _get_referencing_tables(tables)
    references = [
        tables.read(table).select(
            F.col(id_columns[table]).alias("pseudo_id"), F.lit(table).alias("table")
        )
        for table in sorted(
            {PATIENTS_TABLE, *tables_by_alias.values()} & id_columns.keys()
        )
    ]
    counts = (
        F.count_if(F.col("table") == table).alias(name)
        for name, table in tables_by_alias.items()
    )
    return (
        union_all(references)
        .where("pseudo_id IS NOT NULL")
        .groupBy("pseudo_id")
        .agg(*counts)
    )


def _get_referencing_tables(tables: Tables) -> dict[str, str]:
    """Map each table that references patients to its patient ID column."""
    if not tables.has(PATIENTS_TABLE):
        raise FileNotFoundError(f"the store {tables.folder.uri} has no patients")
    return {
        table: name
        for table in tables.tables()
        for name in tables.columns(table)
        if name in _PATIENT_COLUMNS
    }


def _resolve_purge_outcomes(commit: Commit, requests: DataFrame) -> DataFrame:
    row_counts = count_rows_per_patient(
        commit, stored=PATIENTS_TABLE, **PURGE_COUNTS
    ).where("stored > 0")
    outcome_sql = """CASE WHEN admissions_removed + radiographs_unlinked = 0 THEN 'deleted'
                      WHEN authorised THEN 'purged' ELSE 'blocked' END"""
    count_exprs = (
        f"if(outcome = 'blocked', 0, {name}) AS {name}" for name in PURGE_COUNTS
    )
    outcomes = requests.join(row_counts, "pseudo_id").withColumn(
        "outcome", F.expr(outcome_sql)
    )
    return outcomes.selectExpr("pseudo_id", "outcome", *count_exprs)


def _flag_removed_rows(
    removed: DataFrame, few: bool, rows: DataFrame, column: str
) -> DataFrame:
    """Add a ``_removed`` flag (true or null). If ``few`` is set, broadcast the removed IDs to avoid a shuffle."""
    flags = removed.select(
        F.col("pseudo_id").alias(column), F.lit(True).alias("_removed")
    )
    if few:
        return rows.join(F.broadcast(flags), column, "left")
    flagged = salted_join(
        rows.where(F.col(column).isNotNull()), flags, column, rows.columns, "left"
    )
    return flagged.unionByName(
        rows.where(F.col(column).isNull()), allowMissingColumns=True
    )


def _purge_from_table(
    commit: Commit, table: str, column: str, mark: Callable[[DataFrame, str], DataFrame]
) -> None:
    """Rewrite the table's folders that reference a removed patient."""

    def find_removed_ids(ids: DataFrame) -> DataFrame:
        return mark(ids.distinct(), column).where("_removed")

    if not (
        folders := upkeep.find_matching_folders(
            commit, table, find_removed_ids, [column]
        )
    ):
        return
    flagged = mark(commit.read(table, folders), column)
    if "radiograph_id" in flagged.columns:
        retained = flagged.withColumn(
            column, F.when(F.col("_removed").isNull(), F.col(column))
        )
    else:
        retained = flagged.where("_removed IS NULL")
    commit.rewrite(
        table,
        folders,
        commit.layout(table).gather(retained.select(*commit.columns(table))),
    )


def _record_purge_events(commit: Commit, outcomes: DataFrame, now: datetime) -> None:
    """Record one event per patient and event type. Idempotent across reruns of the purge."""
    is_blocked = F.col("outcome") == "blocked"
    event_inputs = outcomes.withColumns(
        {"run": F.concat(F.lit("purge:"), "pseudo_id"), "at": F.lit(now)}
    )
    purge_events = events.build_events(
        event_inputs,
        events.event(
            "patient.removed", "Patient removed", *outcomes.columns, when=~is_blocked
        ),
        events.event(
            "patient.removal_blocked",
            "Patient has records",
            "pseudo_id",
            level="warning",
            when=is_blocked,
        ),
        run="run",
        at="at",
        service="storage",
    )
    new_events = materialize(
        keyed.unseen(
            commit.store, EVENTS_TABLE, purge_events, ["correlation_id", "event"]
        )
    )
    if not new_events.isEmpty():
        events.record(commit, new_events)
