"""Landing zone jobs that validate uploads, catalog them and drop their PII columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock, csv_text, sql
from wardline.jobs import events
from wardline.operators.groups import with_group_aggregates
from wardline.session import run_concurrently, materialize
from wardline.sources import keyed, landing
from wardline.sources.store import Store
from wardline.vocabulary import PII_COLUMNS

CATALOG_TABLE = "landing_catalog"
STRIPPED_TABLE = "stripped_records"


def run_id() -> Column:
    """Derive a deterministic run ID from the upload date and file key, so that retries keep the same ID."""
    upload_date = F.translate(clock.utc_date("uploaded_at").cast("string"), "-", "")
    return F.concat(
        F.lit("run-"),
        upload_date,
        F.lit("-"),
        F.substring(F.sha2("file_key", 256), 1, 24),
    )


def identifying_column_names() -> Column:
    """Return the distinct PII column names in a validated file's ``header``, preserving their case."""
    pattern = sql.literal(rf"(?i)\A(?:{'|'.join(PII_COLUMNS)})\z")
    return F.expr(
        f"if(accepted, array_distinct(filter(header, name -> regexp_like(name, {pattern}))), array())"
    )


def build_file_rejection_event() -> Column:
    """Build the error event for a file that has a rejection ``reason``."""
    file = F.col("file_key").alias("file")
    is_rejected = F.col("reason").isNotNull()
    return events.event(
        "pipeline.file.rejected",
        "File refused",
        file,
        "reason",
        level="error",
        when=is_rejected,
    )


def build_dropped_column_events(dropped_columns: DataFrame, at: str) -> DataFrame:
    """Build a warning event for each (``run_id``, ``column_name``) row."""
    column_name = F.col("column_name").alias("column")
    warning_event = events.event(
        "anonymization.dropped_column",
        "Identifying column dropped",
        column_name,
        level="warning",
    )
    return events.build_events(dropped_columns, warning_event, run="run_id", at=at)


def validate_files(store: Store, files: DataFrame) -> DataFrame:
    """Check that each upload is a readable CSV file, and record an error event for each rejected file."""
    validated_df = landing.validate_csv_files(files).select(
        "file_key", "uploaded_at", "accepted", "reason", "rows_in_csv"
    )
    validation_results = materialize(validated_df)
    with store.commit() as commit:
        runs = validation_results.withColumn("run_id", run_id())
        events.record_if_absent(
            commit,
            events.build_events(
                runs, build_file_rejection_event(), run="run_id", at="uploaded_at"
            ),
        )
    return validation_results.drop("uploaded_at")


def catalog_files(store: Store, files: DataFrame) -> DataFrame:
    """Store each upload's size and content hash, and flag duplicates of earlier uploads."""
    hashed_df = files.select(
        "file_key",
        "uploaded_at",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        landing.content_hash().alias("content_hash"),
    )
    first_key = F.min(F.struct("uploaded_at", "file_key"))["file_key"].alias(
        "first_key"
    )
    catalog = with_group_aggregates(
        hashed_df,
        ["content_hash"],
        ["file_key"],
        F.count("*").alias("copies"),
        first_key,
    )
    with store.commit() as commit:
        return commit.replace(
            CATALOG_TABLE,
            catalog.withColumn("is_duplicate", F.expr("first_key != file_key")),
        )


def strip_identifying_columns(store: Store, files: DataFrame) -> DataFrame:
    """Store the records of readable files without their PII columns, and report the columns dropped from each file.

    Returns ``file_key``, ``column_name`` and ``values_dropped``, the number of non-empty values in that column.
    """
    validated_df = landing.validate_csv_files(files).withColumn(
        "names", identifying_column_names()
    )
    # Only split records into cells for files that contain PII columns.
    parsed_df = validated_df.withColumn(
        "records", F.when(F.size("names") > 0, F.transform("records", csv_text.cells))
    )
    non_empty_count_sql = (
        "size(filter(cells, (cell, place) -> cell != '' AND header[place] = name))"
    )
    counts_sql = f"transform(names, name -> (name, aggregate(records, 0L, (total, cells) -> total + {non_empty_count_sql})))"
    pii_counts = parsed_df.select(
        "file_key",
        "uploaded_at",
        F.inline(F.expr(counts_sql)).alias("column_name", "values_dropped"),
    )

    with store.commit() as commit:
        new_files = keyed.unseen(commit, STRIPPED_TABLE, files, ["file_key"])
        audit_df, _ = run_concurrently(
            store.spark,
            lambda: materialize(pii_counts),
            lambda: commit.append(STRIPPED_TABLE, landing.parse(new_files)),
        )
        events.record_if_absent(
            commit,
            build_dropped_column_events(
                audit_df.withColumn("run_id", run_id()), at="uploaded_at"
            ),
        )
    return audit_df.drop("uploaded_at")
