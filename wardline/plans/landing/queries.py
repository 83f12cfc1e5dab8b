"""Queries that validate, parse, stage and load landing files."""

from pyspark.sql import DataFrame, SparkSession

from wardline.jobs import intake, uploads
from wardline.plans.common import run_available_now, open_or_create_store
from wardline.rules.rulebook import load_rules
from wardline.sources import landing
from wardline.sources.tables import read_table
from wardline.streaming.landing import stage_new_files, read_staging_ledger


def landing_file_screen(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that each upload is a readable CSV file and return its record count and any rejection reason."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return uploads.validate_files(store, read_table(spark, data_dir, "landing_files"))


def landing_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable uploads into string columns, keeping each record's source file and row index."""
    files = read_table(spark, data_dir, "landing_files").withColumn(
        "content_hash", landing.content_hash()
    )
    return landing.parse(files).select(
        "file_key", "row_index", "content_hash", *landing.RECORD_FIELDS
    )


def landing_file_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Catalog each upload with its size and content hash, flagging duplicates of earlier uploads."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return uploads.catalog_files(store, read_table(spark, data_dir, "landing_files"))


def identifying_column_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Strip identifying (PII) columns from the uploads and report which ones each file contained."""
    files = read_table(spark, data_dir, "landing_files")
    return uploads.strip_identifying_columns(
        open_or_create_store(spark, data_dir, at=store_dir), files
    )


def landing_skip_seen_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream uploads into staging, deduplicating by content, and return the staging ledger."""
    store = open_or_create_store(spark, data_dir, at=store_dir)
    return read_staging_ledger(
        run_available_now(stage_new_files, store, data_dir, "landing_files")
    )


def batch_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "patients/",
    store_dir: str | None = None,
) -> DataFrame:
    """Load and score the patients in every CSV file under a prefix, and return a summary per file."""
    files = read_table(spark, data_dir, "landing_files")
    return intake.ingest_files(
        open_or_create_store(spark, data_dir, at=store_dir),
        files,
        load_rules(),
        prefix=prefix,
    ).select(
        "file_key",
        "run_id",
        "status",
        "reason",
        "records_in",
        "valid",
        "rejected",
        "rejects_persisted",
        "pacientes_insertados",
        "ingresos_insertados",
        "triage_completed",
    )
