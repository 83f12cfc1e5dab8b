"""Parse CSV files uploaded to the landing zone, each with its own header, into rows of string fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import csv_text, sql
from wardline.functions.cells import null_if_blank
from wardline.sources.files import read_tree
from wardline.vocabulary import FORM_FIELDS, NOTE_FIELD

RECORD_FIELDS = (*FORM_FIELDS, NOTE_FIELD)
# Maps file metadata columns to their names in staged records.
STAGED_NAMES = {"file_key": "source_file", "uploaded_at": "received_at"}

# Records from files above this size are repartitioned, so they are not all processed by the task that read the file.
LARGE_FILE_BYTES = 1024 * 1024


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree with the ``landing_files`` schema. File keys are paths relative to ``root``.

    ``arrivals.watch_folder`` is the streaming equivalent.
    """
    return read_tree(spark, root).toDF("file_key", "uploaded_at", "content")


def content_hash() -> Column:
    """Return the SHA-256 of a file's ``content`` as lowercase hex."""
    return F.sha2("content", 256)


def validate_csv_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, adding ``accepted``, ``reason``, ``rows_in_csv``, its ``header`` cells and data ``records``.

    A file is rejected as a whole, for the first reason that applies: ``extension`` (its key does not end with
    .csv), ``encoding`` (not UTF-8), ``parser`` (an unclosed quote, or a record with more cells than the header) or
    ``read_error`` (no header). A rejected file has no records.
    """
    raw_text = F.col("content").cast("string")
    is_csv = F.col("file_key").endswith(".csv")
    rejection_reason = (
        F.when(~is_csv, "extension")
        .when(F.col("text").isNull(), "encoding")
        .when(~csv_text.is_well_formed(F.col("text"), F.array_size("header")), "parser")
        .when(F.col("header").isNull(), "read_error")
    )
    return (
        files_df.withColumn(
            "text",
            F.when(is_csv & F.is_valid_utf8(raw_text), csv_text.strip_bom(raw_text)),
        )
        .withColumn("records", csv_text.records(F.col("text")))
        .withColumn("header", csv_text.cells(F.get("records", 0)))
        .withColumn("reason", rejection_reason)
        .withColumn(
            "records",
            F.expr(
                "CASE WHEN reason IS NULL THEN slice(records, 2, size(records)) END"
            ),
        )
        .withColumns(
            {
                "accepted": F.col("reason").isNull(),
                "rows_in_csv": F.array_size("records").cast("bigint"),
            }
        )
        .drop("text")
    )


def field_positions(fields: Sequence[str] = RECORD_FIELDS) -> Column:
    """Return a ``places`` column with each field's zero-based position in the file's ``header``, or -1 if absent."""
    positions_sql = f"transform(array({sql.literals(fields)}), field -> int(array_position(header, field)) - 1)"
    return F.expr(positions_sql).alias("places")


def explode_records(
    validated_df: DataFrame,
    passthrough_cols: Sequence[str],
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Explode validated files into rows of ``passthrough_cols``, field positions (``places``), ``row_index`` and ``record``.

    A file without records, rejected or not, keeps one row with a null record.
    """
    with_positions_df = validated_df.select(
        *passthrough_cols, "records", field_positions(fields)
    )
    # The outer variant also keeps Spark from adding a size filter, which would validate each file a second time.
    exploded_df = with_positions_df.select(
        *passthrough_cols,
        "places",
        F.posexplode_outer("records").alias("row_index", "record"),
    )
    return exploded_df.withColumn("row_index", F.col("row_index").cast("bigint"))


def extract_fields(
    records_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Replace ``record`` and ``places`` from ``explode_records`` with one column per field, null if absent or blank."""
    passthrough_cols = [
        sql.name(column)
        for column in records_df.columns
        if column not in ("record", "places")
    ]
    field_exprs = (
        f"get(cells, places[{index}]) AS {sql.name(field)}"
        for index, field in enumerate(fields)
    )
    fields_df = records_df.withColumn(
        "cells", csv_text.cells(F.col("record"))
    ).selectExpr(*passthrough_cols, *field_exprs)
    return fields_df.withColumns({field: null_if_blank(field) for field in fields})


def parse(files_df: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Parse accepted files into one row per record, with the file's metadata columns, ``row_index`` and ``fields``.

    Each field is resolved by name against the file's own header. It is null if absent or blank.
    """
    passthrough_cols = [column for column in files_df.columns if column != "content"]
    is_large = F.octet_length("content") > LARGE_FILE_BYTES
    small_df, large_df = (
        explode_records(
            validate_csv_files(files_df.where(size_filter)), passthrough_cols, fields
        )
        for size_filter in (~is_large, is_large)
    )
    records_df = small_df.unionByName(large_df.repartition("file_key", "row_index"))
    return extract_fields(records_df.where(F.col("record").isNotNull()), fields)
