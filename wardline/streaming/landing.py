"""Streaming ingestion from the landing zone: load uploads on arrival, or stage them deduplicated by content hash."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline.jobs import events, intake, uploads
from wardline.jobs.runs import RUNS_TABLE
from wardline.jobs.scoring import Scorer, rule_scorer
from wardline.operators.groups import first_per_key
from wardline.operators.joins import broadcast_if_small
from wardline.rules.rulebook import EntityRules
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed, landing
from wardline.sources.arrivals import watch_folder
from wardline.sources.store import Commit, Store
from wardline.sources.tables import STAGING_TABLE
from wardline.streaming.runner import materialize_batch, start, get_checkpoint_root

LEDGER_TABLE = "landing_ledger"

_ARRIVALS_TABLE = "landing_arrivals"
_STAGED_FIELDS = ("pseudo_id", *landing.RECORD_FIELDS)


def load_arrivals(
    store: Store,
    root: str,
    rules: EntityRules,
    scorer: Scorer | None = rule_scorer,
    prefix: str = "patients/",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Ingest each CSV file that arrives under a landing folder exactly once, using ``intake.ingest_files``.

    An empty or unreadable upload is recorded as a failed run with the reason ``read_error``.
    """

    def process_batch(_: Commit, batch_df: DataFrame) -> None:
        store.transact(lambda commit: keyed.arrange(commit, RUNS_TABLE, "file_key"))
        # Ingestion commits separately and skips already processed files if the batch is replayed.
        intake.ingest_files(
            store, materialize_batch(batch_df, store), rules, scorer, prefix
        )

    journal_path = f"{get_checkpoint_root(store)}/{_ARRIVALS_TABLE}_journal"
    files = watch_folder(store.spark, root, journal_path)
    # A one-off run on a Python data source stops after one batch, even if that batch only retries an unfinished one.
    if not every and store.folder.exists(journal_path):
        start(files, store, _ARRIVALS_TABLE, process_batch).awaitTermination()
    return start(files, store, _ARRIVALS_TABLE, process_batch, every)


def stage_new_files(
    store: Store, files: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate CSV files by content hash, stage their records and count duplicate uploads in a ledger.

    The records and ledger are written in the same commit, so an interrupted file is safely reprocessed on restart.
    """
    hashed_files = files.where(F.col("file_key").endswith(".csv")).withColumn(
        "content_hash", landing.content_hash()
    )
    return start(hashed_files, store, LEDGER_TABLE, _stage_files, every)


def _stage_files(commit: Commit, files: DataFrame) -> None:
    store = commit.store
    # Deduplicate on metadata only, then join back to the scan for the file contents.
    upload_keys = ["uploaded_at", "file_key"]
    first_uploads = first_per_key(
        files.drop("content"),
        ["content_hash"],
        upload_keys,
        F.count("*").alias("copies"),
    )
    unique_uploads = materialize(first_uploads.withColumn("run_id", uploads.run_id()))
    new_uploads = materialize(
        keyed.unseen(commit, LEDGER_TABLE, unique_uploads, ["content_hash"])
    )
    new_files = files.drop("content_hash").join(
        broadcast_if_small(new_uploads), upload_keys
    )

    entries = landing.validate_csv_files(new_files).selectExpr(
        "content_hash", "file_key handled_key", "reason", "copies files_seen"
    )
    if store.has(LEDGER_TABLE):
        duplicates = keyed.read_matching_rows(
            commit, LEDGER_TABLE, unique_uploads, ["content_hash"]
        ).join(unique_uploads, "content_hash")
        entries = entries.union(
            duplicates.selectExpr(
                "content_hash", "handled_key", "reason", "files_seen + copies"
            )
        )
    staged_records = landing.parse(
        new_files.drop("copies"), _STAGED_FIELDS
    ).withColumnsRenamed(landing.STAGED_NAMES)
    ledger, _ = run_concurrently(
        store.spark,
        lambda: keyed.upsert(commit, LEDGER_TABLE, entries, ["content_hash"]),
        lambda: commit.append(STAGING_TABLE, staged_records),
    )

    skipped_count = F.expr("least(copies, files_seen - 1)")
    skipped_event = events.event(
        "pipeline.file.skipped",
        "Files already present",
        skipped_count.alias("files"),
        "handled_key",
        when=skipped_count > 0,
    )
    outcomes = unique_uploads.join(ledger, "content_hash")
    events.record(
        commit,
        events.build_events(
            outcomes,
            uploads.build_file_rejection_event(),
            skipped_event,
            run="run_id",
            at="uploaded_at",
        ),
    )


def read_staging_ledger(store: Store) -> DataFrame:
    """Return the ``status``, uploads seen and skipped, and current staging table row count for each content hash."""
    staged_counts = store.read(STAGING_TABLE).groupBy("content_hash").count()
    ledger = store.read(LEDGER_TABLE).join(staged_counts, "content_hash", "left")
    return ledger.selectExpr(
        "content_hash",
        "handled_key",
        "if(reason IS NULL, 'staged', 'rejected') AS status",
        "files_seen",
        "files_seen - 1 AS files_skipped",
        "ifnull(count, 0) AS records_staged",
    )
