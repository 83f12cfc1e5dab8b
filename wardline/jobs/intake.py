"""Batch ingestion: validate forms, pseudonymise, load and score the valid ones, and record a summary of each run.

Staged rows and landed files are prepared first and then written in one commit, so a form's patient, admission and
predictions are written atomically with the record that it was processed. Concurrent writers never fail a load, and
only force it to prepare its forms again if they load some of the same ones.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import clinical, normalize, sql
from wardline.functions.binding import codegen_barrier
from wardline.functions.cells import build_failure_reasons
from wardline.jobs import records, uploads
from wardline.jobs.decisions import COMPLETED
from wardline.jobs.loading import (
    LoadResult,
    PreparedForms,
    prepare_forms,
    record_metrics,
    write_forms,
)
from wardline.jobs.quality import (
    REJECTS_TABLE,
    drop_pii_columns,
    find_pii_columns,
    raw_record,
)
from wardline.jobs.runs import RUNS_TABLE, record_run_events, summarize_runs
from wardline.jobs.scoring import Scorer, rule_scorer
from wardline.operators.groups import union_all
from wardline.operators.joins import broadcast_if_small
from wardline.operators.metrics import with_share
from wardline.operators.validation import validate
from wardline.rules.rulebook import EntityRules
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed, landing
from wardline.sources.large_csv import LargeCsvFiles
from wardline.sources.store import Commit, Store
from wardline.sources.tables import ADMISSIONS_TABLE
from wardline.vocabulary import CONDITIONS_FIELD, ROW_KEY

# Source file metadata attached to each record.
_SOURCE_COLUMNS = ("run_id", "file_key", "uploaded_at")
# Grouping columns for the form counts used in run summaries.
_COUNT_GROUP_COLUMNS = ("run_id", "source_file", "received_at", "is_valid")


@dataclass(frozen=True)
class _Batch:
    """Prepared forms, the PII columns dropped from each run, and the file validation results, if any."""

    forms: PreparedForms
    dropped_columns: DataFrame
    files: DataFrame | None = None


class _ConcurrentLoadError(Exception):
    """Another writer has loaded some of the same forms."""


def ingest_rows(
    store: Store,
    rows: DataFrame,
    rules: EntityRules,
    scorer: Scorer | None = rule_scorer,
) -> LoadResult:
    """Load the staged rows that are not yet loaded or quarantined. Each valid row creates a new patient."""
    populated_pii_columns = build_failure_reasons(
        *({f"string({sql.name(name)}) != ''": name} for name in find_pii_columns(rows))
    )

    def deduplicate_and_validate(partitioned: DataFrame) -> DataFrame:
        # Duplicates fall in the same range partition, so deduplication needs no extra shuffle.
        return _validate_csv_rows(rules, partitioned.distinct())

    def prepare_batch() -> _Batch:
        new_rows = _filter_unprocessed_rows(
            store, drop_pii_columns(rows.withColumn("leaks", populated_pii_columns))
        )
        forms = prepare_forms(
            new_rows,
            deduplicate_and_validate,
            rules.name,
            scorer,
            by=[*_COUNT_GROUP_COLUMNS, "leaks"],
        )
        dropped_columns = forms.tallies.select(
            "run_id", "received_at", F.explode("leaks").alias("column_name")
        )
        return _Batch(
            forms,
            dropped_columns.groupBy("run_id", "column_name").agg(
                F.min("received_at").alias("started_at")
            ),
        )

    return _load_with_retry(store, prepare_batch)


def _load_with_retry(store: Store, prepare_batch: Callable[[], _Batch]) -> LoadResult:
    """Prepare and write the unprocessed input, retrying if a concurrent load overlaps with it.

    Each conflict leaves less unprocessed input, so the loop terminates.
    """
    while True:
        earlier_runs = set(store.folders(RUNS_TABLE))
        with suppress(_ConcurrentLoadError):
            return store.transact(partial(_write_batch, prepare_batch(), earlier_runs))


def _write_batch(batch: _Batch, earlier_runs: set[str], commit: Commit) -> LoadResult:
    store = commit.store
    result = write_forms(commit, batch.forms)
    run_counts = _build_run_counts(batch.forms, result) + (
        [] if batch.files is None else [batch.files]
    )
    runs, _ = run_concurrently(
        commit.spark,
        lambda: summarize_runs(commit, run_counts),
        lambda: record_metrics(commit, result, "batch"),
    )
    # The remaining steps depend on concurrent writers and involve only a few rows per run.
    commit.take_turn()
    concurrent_runs = [
        folder for folder in store.folders(RUNS_TABLE) if folder not in earlier_runs
    ]
    join_key = "run_id" if batch.files is None else "file_key"
    if (
        concurrent_runs
        and not runs.join(
            store.read(RUNS_TABLE, concurrent_runs), join_key, "left_semi"
        ).isEmpty()
    ):
        if (
            batch.files is not None
            or _filter_unprocessed_rows(store, result.checked).count()
            < result.counts["records_in"]
        ):
            raise _ConcurrentLoadError
    record_run_events(
        commit, runs, batch.dropped_columns, scoring=result.scores is not None
    )
    return result


def _filter_unprocessed_rows(store: Store, rows: DataFrame) -> DataFrame:
    """Drop the rows that are already loaded or quarantined.

    Only the history of the same source files is checked. It is usually empty, in which case the rows are not shuffled.
    """
    history = [
        store.read(table)
        for table in (ADMISSIONS_TABLE, REJECTS_TABLE)
        if store.has(table)
    ]
    keys = [
        table.select(*ROW_KEY)
        for table in history
        if set(ROW_KEY) <= set(table.columns)
    ]
    if not keys:
        return rows
    files = broadcast_if_small(materialize(rows.select("source_file").distinct()))
    processed_keys = materialize(
        union_all(keys).join(files, "source_file", "left_semi")
    )
    return rows.join(broadcast_if_small(processed_keys), list(ROW_KEY), "left_anti")


def ingest_files(
    store: Store,
    files: DataFrame,
    rules: EntityRules,
    scorer: Scorer | None = rule_scorer,
    prefix: str = "patients/",
    key: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest the file with the given ``key``, or every CSV file under ``prefix``, as one run per file.

    An unreadable file fails only its own run. Already processed keys are skipped, so a corrected file needs a new key.
    Runs are timestamped with ``now``, defaulting to the file's upload time. Returns all run summaries in the store.
    """
    file_key = F.col("file_key")
    file_filter = (
        file_key == key
        if key
        else file_key.startswith(prefix) & file_key.endswith(".csv")
    )
    metadata_struct = F.struct("reason", "size_bytes", "content_hash", "leaks")
    content_stats = {
        "size_bytes": F.octet_length("content").cast("bigint"),
        "content_hash": landing.content_hash(),
    }

    def prepare_batch() -> _Batch:
        new_files = _get_unprocessed_files(store, files.where(file_filter), now)
        validated = landing.validate_csv_files(new_files).withColumns(
            content_stats | {"leaks": uploads.identifying_column_names()}
        )
        lines = landing.explode_records(
            validated.withColumn("file", metadata_struct), [*_SOURCE_COLUMNS, "file"]
        )
        # Materialize so that each file is read and validated once. Only its first row keeps the file-level metadata.
        lines = materialize(
            lines.withColumn("file", F.expr("if(row_index > 0, NULL, file)"))
        )
        file_metadata = lines.where("file IS NOT NULL").select(
            *_SOURCE_COLUMNS, "file.*"
        )
        return _prepare_records(
            file_metadata, lines.where("record IS NOT NULL").drop("file"), rules, scorer
        )

    _load_with_retry(store, prepare_batch)
    return store.read(RUNS_TABLE)


def ingest_large_files(
    store: Store,
    source: LargeCsvFiles,
    rules: EntityRules,
    scorer: Scorer | None = rule_scorer,
    now: datetime | None = None,
) -> DataFrame:
    """Like ``ingest_files``, but for backfilling files of any size. Returns the run summaries for these files.

    These runs have no content hash, since computing one would require a single task to read the whole file.
    """

    def prepare_batch() -> _Batch:
        new_files = materialize(_get_unprocessed_files(store, source.files, now))
        file_metadata = new_files.select(
            *_SOURCE_COLUMNS,
            "reason",
            "size_bytes",
            uploads.identifying_column_names().alias("leaks"),
        )
        lines = source.records_of(
            new_files.where("accepted").select(
                *_SOURCE_COLUMNS, landing.field_positions()
            )
        )
        return _prepare_records(file_metadata, lines, rules, scorer)

    _load_with_retry(store, prepare_batch)
    return store.read(RUNS_TABLE).join(source.files, "file_key", "left_semi")


def _get_unprocessed_files(
    store: Store, files: DataFrame, now: datetime | None
) -> DataFrame:
    """Return the files that no run has processed yet, each with its ``run_id``."""
    if store.has(RUNS_TABLE):
        # Compare the keys alone to avoid shuffling the file contents.
        new_keys = materialize(
            keyed.unseen(store, RUNS_TABLE, files.select("file_key"), ["file_key"])
        )
        files = files.join(broadcast_if_small(new_keys), "file_key", "left_semi")
    new_files = files.withColumn("run_id", uploads.run_id())
    return new_files.withColumn("uploaded_at", F.lit(now)) if now else new_files


def _prepare_records(
    files: DataFrame, lines: DataFrame, rules: EntityRules, scorer: Scorer | None
) -> _Batch:
    """Build a batch from the unparsed records of validated files. Every file gets a run, even if it was rejected."""

    def parse_and_validate(partitioned: DataFrame) -> DataFrame:
        return _validate_csv_rows(rules, landing.extract_fields(partitioned))

    forms = prepare_forms(
        lines.withColumnsRenamed(landing.STAGED_NAMES),
        parse_and_validate,
        rules.name,
        scorer,
        by=_COUNT_GROUP_COLUMNS,
    )
    file_results = files.withColumnRenamed("uploaded_at", "started_at")
    dropped_columns = file_results.select(
        "run_id", "started_at", F.explode("leaks").alias("column_name")
    )
    return _Batch(forms, dropped_columns, file_results.drop("leaks"))


def case_mix(rows: DataFrame, rules: EntityRules) -> DataFrame:
    """Count the valid staged forms by triage class and suspected disease, without loading them."""
    conditions = normalize.conditions(
        normalize.condition_items(F.col(CONDITIONS_FIELD))
    )
    forms = (
        validate(rows, rules)
        .where("is_valid")
        .withColumns(records.build_typed_columns() | {CONDITIONS_FIELD: conditions})
    )
    labels = [
        clinical.triage_by_rules().alias("triage_class"),
        clinical.disease_by_rules().alias("disease"),
    ]
    cases = (
        forms.select(*ROW_KEY, *labels).distinct().groupBy("triage_class", "disease")
    )
    return with_share(
        cases.agg(F.count("*").alias("forms")), "forms", within=["triage_class"]
    )


def _validate_csv_rows(rules: EntityRules, rows: DataFrame) -> DataFrame:
    derived_columns = {
        "raw_record": F.when(~F.col("is_valid"), raw_record(rows)),
        "is_valid": codegen_barrier(F.col("is_valid")),
        "condition_items": normalize.condition_items(F.col(CONDITIONS_FIELD)),
    }
    return records.cast_csv_forms(validate(rows, rules).withColumns(derived_columns))


def _build_run_counts(forms: PreparedForms, result: LoadResult) -> list[DataFrame]:
    """Build the partial counts that sum to each run's counters.

    The commit is atomic, so the counts from preparation are reused. Pending scores are only queried if the score
    write reported any.
    """
    valid_counters, rejected_counters = [
        "valid",
        "pacientes_insertados",
        "ingresos_insertados",
    ], ["rejected", "rejects_persisted"]
    valid_counters += [] if result.scores is None else ["triage_completed"]
    count_exprs = [f"if(is_valid, count, 0) AS {name}" for name in valid_counters]
    count_exprs += [f"if(is_valid, 0, count) AS {name}" for name in rejected_counters]
    run_columns = ["run_id", "source_file AS file_key", "received_at AS started_at"]
    run_counts = [
        forms.tallies.selectExpr(*run_columns, "count AS records_in", *count_exprs)
    ]
    if result.counts["triage_pending"]:
        pending = result.scores.where(F.col("status") != COMPLETED)
        run_counts.append(
            pending.selectExpr(
                "correlation_id AS run_id",
                "-1 AS triage_completed",
                "1 AS triage_pending",
            )
        )
    return run_counts
