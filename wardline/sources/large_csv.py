"""Validate and parse CSV files of any size in parallel blocks, using the same rules as for uploads.

Whether a line break ends a record depends on all preceding quotes, so each block is parsed speculatively for both
initial states: outside and inside quotes. The state at each block's last line then determines which parse is correct.
See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019), for background.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions import csv_text
from wardline.operators.joins import broadcast_if_small
from wardline.session import materialize
from wardline.sources.files import list_tree, escape_glob, unescaped_path
from wardline.sources.landing import RECORD_FIELDS, field_positions, extract_fields

_BLOCK = ["uri", "block"]
_HAS_TEXT = r"line NOT IN ('', '\r')"
_HEADER_INDEX = -1


class LargeCsvFiles:
    """Parallel reader for the CSV file at ``path``, or all files under it, each with its own header.

    ``files`` has one row per file: ``file_key`` (its full path), ``uploaded_at``, ``size_bytes``, and the ``header``,
    ``accepted``, ``reason`` and ``rows_in_csv`` that ``landing.validate_csv_files`` would return. The only difference
    is that a carriage return at the very end of a file counts as a line ending.
    """

    def __init__(self, spark: SparkSession, path: str):
        lines_df = materialize(_parse_both_quote_states(spark, path))
        file_states_df = materialize(_resolve_block_quote_states(lines_df))
        blocks_df = file_states_df.where("is_utf8 AND NOT ends_open").selectExpr(
            "file_key", "uri", "inline(blocks)"
        )
        self._blocks = materialize(blocks_df)
        self._records = _assemble_records(lines_df, self._blocks)
        self.files = materialize(self._screen(list_tree(spark, path), file_states_df))

    def records_of(self, files_df: DataFrame) -> DataFrame:
        """Join ``files_df`` (a ``file_key`` and a few small columns) to its data records, adding ``row_index`` and ``record``."""
        # Join records to files by block, so that a large file does not become a hot key.
        blocks_df = materialize(
            self._blocks.select(*_BLOCK, "file_key").join(files_df, "file_key")
        )
        records_df = self._records.where(F.col("row_index") > _HEADER_INDEX)
        return records_df.join(broadcast_if_small(blocks_df), _BLOCK).select(
            *files_df.columns, "row_index", "record"
        )

    def parse(self, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
        """Parse accepted files into one row per record: ``file_key``, ``row_index`` and ``fields`` (null if blank)."""
        accepted_df = self.files.where("accepted").select(
            "file_key", field_positions(fields)
        )
        return extract_fields(self.records_of(accepted_df), fields)

    def _screen(self, listing_df: DataFrame, file_states_df: DataFrame) -> DataFrame:
        cells = csv_text.cells(F.col("record"))
        header_records_df = self._records.where(
            F.col("row_index") == _HEADER_INDEX
        ).join(self._blocks, _BLOCK)
        headers_df = materialize(
            header_records_df.select("file_key", cells.alias("header"))
        )
        records_df = self.records_of(
            headers_df.select("file_key", F.size("header").alias("width"))
        )
        record_stats_df = records_df.groupBy("file_key").agg(
            F.count("*").alias("records"),
            F.bool_or(F.size(cells) > F.col("width")).alias("too_wide"),
        )
        rejection_reason = (
            F.when(~F.col("file_key").endswith(".csv"), "extension")
            .when(~F.col("is_utf8"), "encoding")
            .when(F.col("ends_open") | F.col("too_wide"), "parser")
            .when(F.col("header").isNull(), "read_error")
        )
        files_df = listing_df.toDF("file_key", "uploaded_at", "size_bytes")
        return (
            files_df.join(file_states_df, "file_key", "left")
            .join(headers_df, "file_key", "left")
            .join(record_stats_df, "file_key", "left")
            .withColumn("reason", rejection_reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn(
                "rows_in_csv", F.expr("if(accepted, coalesce(records, 0), NULL)")
            )
            .select(*files_df.columns, "header", "accepted", "reason", "rows_in_csv")
        )


def _parse_both_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Return each line with two parser states (``readings``): for a block starting outside quotes, and inside them.

    Each state holds whether a quote is open before and after the line, and the block's running count of completed
    records (``ended``).
    """
    text_df = spark.read.text(
        escape_glob(path),
        lineSep="\n",
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        "value AS line",
    )
    block_window = Window.partitionBy(*_BLOCK).orderBy("position")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A line resets the quote state to a fixed value, preserves it or flips it. Only flips since the last reset count.
    transitions_df = (
        lines_df.withColumn(
            "from_outside", csv_text.has_unclosed_quote(F.col("line")).cast("int")
        )
        .withColumn(
            "from_inside",
            csv_text.has_unclosed_quote(F.concat(F.lit('"'), "line")).cast("int"),
        )
        .withColumn("flips", F.sum("from_outside").over(running_window))
        .withColumn(
            "void",
            F.expr(
                "max(if(from_outside = from_inside, flips - from_outside, NULL))"
            ).over(running_window),
        )
    )
    parser_states = []
    for starts_in_quotes in (False, True):
        is_open = F.expr(
            f"coalesce(flips - void, flips + {int(starts_in_quotes)}) % 2 = 1"
        )
        was_open = F.lag(is_open, 1, starts_in_quotes).over(block_window)
        record_count = F.count_if(~is_open & F.expr(_HAS_TEXT)).over(running_window)
        parser_states.append(
            F.struct(
                was_open.alias("was_open"),
                is_open.alias("is_open"),
                record_count.alias("ended"),
            )
        )
    return transitions_df.select(
        *lines_df.columns,
        F.array(*parser_states).alias("readings"),
        F.bool_and(F.is_valid_utf8("line")).over(running_window).alias("is_utf8"),
        F.lead("position").over(block_window).isNull().alias("is_last"),
    )


def _resolve_block_quote_states(lines_df: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state, returning one row per file.

    Each entry in ``blocks`` has the index of the correct parse (``reading``) and the preceding record count (``before``).
    """
    summaries = F.sort_array(F.collect_list(F.struct("block", "readings"))).alias(
        "summaries"
    )
    files_df = (
        lines_df.where("is_last")
        .groupBy("uri")
        .agg(summaries, F.bool_and("is_utf8").alias("is_utf8"))
    )
    start_state = "element_at(starts, -1)"
    end_state = f"summary.readings[{start_state}.reading]"
    next_state = f"struct(int({end_state}.is_open) AS reading, {start_state}.before + {end_state}.ended AS before)"
    initial_state = "struct(0 AS reading, 0L AS before)"
    start_states = F.expr(
        f"aggregate(summaries, array({initial_state}), (starts, summary) -> starts || array({next_state}))"
    )
    block_struct = "struct(summary.block AS block, starts[n].reading AS reading, starts[n].before AS before)"
    return files_df.withColumns(
        {"file_key": unescaped_path("uri"), "starts": start_states}
    ).selectExpr(
        "uri",
        "file_key",
        "is_utf8",
        f"{start_state}.reading = 1 AS ends_open",
        f"transform(summaries, (summary, n) -> {block_struct}) AS blocks",
    )


def _assemble_records(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Assemble lines into indexed records, each assigned to the block of its first line.

    Only multiline records are shuffled and materialized again. The rest are read from the materialized ``lines_df``.
    """
    indexed_df = (
        lines_df.join(broadcast_if_small(blocks_df), _BLOCK)
        .withColumn("state", F.expr("readings[reading]"))
        .where(f"state.is_open OR {_HAS_TEXT}")
        .withColumn(
            "row_index",
            F.expr("before + state.ended - int(NOT state.is_open)") + _HEADER_INDEX,
        )
    )
    is_multiline = F.expr("state.was_open OR state.is_open")
    single_line_df = indexed_df.where(~is_multiline).select(
        "uri", "row_index", "block", "line"
    )
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(block, position, line))).line, '\n')"
    )
    multiline_df = materialize(
        indexed_df.where(is_multiline)
        .groupBy("uri", "row_index")
        .agg(F.min("block"), record_text)
    )
    return single_line_df.union(multiline_df).select(
        *_BLOCK, "row_index", F.regexp_replace("line", r"\r\z", "").alias("record")
    )
