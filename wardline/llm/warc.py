"""Read and write WARC records of any size as a DataFrame with one row per record id and chunk number."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardline.llm.arrays import BATCH_BYTES, BATCH_ROWS
from wardline.llm.frames import salted_join, checkpoint_and_cleanup
from wardline.llm.picking import split_by_ids
from wardline.llm.warc_format import RecordChunk, WarcWriter, read_chunks
from wardline.operators.ordering import range_partition
from wardline.sources.files import Folder, escape_glob

CHUNK_SCHEMA = """
    record_id string, chunk_number int, is_last boolean, payload_bytes long, headers map<string, string>,
    http_header binary, data binary, running_sha256 string"""
CHUNK_BYTES = 64 * 1024
PAGE_ID_HEADER = "Page-ID"

_MANIFEST = "manifest.parquet"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or malformed, or a payload does not match its declared digest."""


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a chunked record with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response, and the rest become revisits that reference it and store no payload. Only digests are grouped, never
    payloads.

    A null ``html`` is treated as empty and a null ``url`` as ``about:blank``. Rows with a null id are always
    responses, and rows with the same id and payload get the same record type. Other columns are ignored. Empty input
    produces no chunks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    dedup_candidates = rows.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = checkpoint_and_cleanup(dedup_candidates.drop("payload"))
    agg_exprs = F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias(
        "members"
    )
    duplicates = checkpoint_and_cleanup(
        digests.groupBy("digest").agg(*agg_exprs).where("members > 1")
    )
    revisits = checkpoint_and_cleanup(
        salted_join(digests, duplicates, "digest", "page_id").where(
            "page_id != original.page_id"
        )
    )
    responses = split_by_ids(rows, revisits.select("page_id", "digest")).others
    records = responses.unionByName(
        revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
    )

    is_revisit = F.col("original").isNotNull()
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce("url", F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "Content-Type": F.lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
    }
    all_headers = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    headers = F.map_filter(all_headers, lambda _, value: value.isNotNull())
    last_chunk_expr = f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})"
    is_first = F.col("chunk_number") == 0
    return records.withColumn(
        "chunk_number", F.expr(f"explode(sequence(0, {last_chunk_expr}))")
    ).select(
        _record_id("page_id", "url").alias("record_id"),
        "chunk_number",
        F.expr(f"chunk_number = {last_chunk_expr} AS is_last"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(is_first, headers).alias("headers"),
        F.when(is_first, F.lit(_HTTP_HEADER)).alias("http_header"),
        F.expr(
            f"substr(payload, chunk_number * {chunk_bytes} + 1, {chunk_bytes}) AS data"
        ),
    )


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = 2**30, level: int = 3
) -> None:
    """Stream chunks to ``.warc.gz`` files of about ``file_bytes`` each, in a folder accessible to all executors.

    A record's chunks must be consecutive within one partition, as produced by ``pages_to_chunks`` and
    ``read_archives``. Spark commits the manifest last, and it lists only files from successful tasks, so orphaned
    files from failed tasks are never read. Fails if the folder already has a manifest.
    """
    uri = Folder(chunks.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (RecordChunk(**row) for batch in batches for row in batch.to_pylist())
        fs, path = _resolve_uri(uri)
        for first_chunk in rows:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            record_count = 0
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=BATCH_BYTES
            ) as stream:
                writer = WarcWriter(stream, level)
                for chunk in chain([first_chunk], rows):
                    writer.write(chunk)
                    record_count += chunk.is_last
                    if chunk.is_last and stream.tell() >= file_bytes:
                        break
            if not writer.between_records:
                raise ValueError(f"{chunk.record_id} lacks its last chunk")
            yield pa.record_batch({"name": [file_name], "records": [record_count]})

    manifest = chunks.select(*RecordChunk._fields[:-1]).mapInArrow(
        write_partition, "name string, records long"
    )
    manifest.write.parquet(f"{uri}/{_MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each archive in the folder's manifest, falling back to a recursive WARC file listing."""
    root = Folder(spark, folder)
    if root.exists(_MANIFEST):
        manifest = spark.read.parquet(f"{escape_glob(root.uri)}/{_MANIFEST}")
        return manifest.select(F.concat(F.lit(f"{root.uri}/"), "name").alias("path"))
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(escape_glob(root.uri)).select("path")


def validate_archives(archives: DataFrame) -> DataFrame:
    """Fully scan each file in the ``path`` column so corrupt files can be quarantined without failing a job.

    Returns ``path``, the number of ``records`` started, and the first error as ``damage`` (null for a valid file).
    Pass the valid files to ``read_archives``. A file that cannot be opened fails its task instead of being reported
    as corrupt.
    """
    schema_ddl = "path string, records long, damage string"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            record_count, error_message = 0, None
            try:
                for chunk in _read_file_chunks(path, CHUNK_BYTES):
                    record_count += chunk.chunk_number == 0
            except CorruptArchiveError as error:
                error_message = str(error.__cause__)
            yield pa.record_batch(
                [[path], [record_count], [error_message]], schema=schema
            )

    return checkpoint_and_cleanup(
        range_partition(archives.select("path"), "path").mapInArrow(
            validate_partition, schema_ddl
        )
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped files in the ``path`` column as chunks (``CHUNK_SCHEMA``) with running digests.

    Each task buffers only a few megabytes, regardless of record size. A corrupt file fails the job with an error
    naming the file; use ``validate_archives`` to identify such files first.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in _read_file_chunks(path, chunk_bytes):
                buffer.append(chunk._asdict())
                buffered_bytes += len(chunk.data)
                if buffered_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    # Without the checkpoint, Spark would underestimate the output size from the small path list
    # and broadcast the chunks in a join.
    return range_partition(
        checkpoint_and_cleanup(archives.select("path")), "path"
    ).mapInArrow(read_partition, CHUNK_SCHEMA)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record: ``record_id``, ``headers``, and the observed ``payload_bytes`` and ``payload_sha256``.

    A revisit takes its payload size and digest from the record it references, along with that record's headers as
    ``original_headers``. All three are null if the referenced record is not in ``chunks``.
    """
    boundary_chunks = checkpoint_and_cleanup(
        chunks.where("chunk_number = 0 OR is_last").drop("data", "http_header")
    )
    payloads = boundary_chunks.where("is_last").selectExpr(
        "record_id", "payload_bytes", "running_sha256 AS payload_sha256"
    )
    records = boundary_chunks.where("chunk_number = 0").select("record_id", "headers")
    is_revisit = F.col("headers")["WARC-Type"].eqNullSafe("revisit")
    stored = records.where(~is_revisit).join(
        payloads.dropDuplicates(["record_id"]), "record_id"
    )
    revisits = records.where(is_revisit).withColumn(
        "original", F.col("headers")["WARC-Refers-To"]
    )
    originals = stored.dropDuplicates(["record_id"]).toDF(
        "original", "original_headers", *stored.columns[2:]
    )
    revisit_counts = revisits.groupBy("original").agg(F.count("*").alias("members"))
    resolved = salted_join(
        revisits, originals, "original", "record_id", "left", revisit_counts
    ).drop("original")
    return stored.unionByName(resolved, allowMissingColumns=True)


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID (version 8) so record ids are deterministic across task retries."""
    name_hash = F.sha2(
        F.concat_ws(" ", "digest", F.col(page_id_col).cast("string"), url_col), 256
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _read_file_chunks(uri: str, chunk_bytes: int) -> Iterator[RecordChunk]:
    fs, path = _resolve_uri(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=BATCH_BYTES) as raw:
        try:
            yield from read_chunks(
                gzip.open(raw) if uri.endswith(".gz") else io.BufferedReader(raw),
                chunk_bytes,
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{uri} is damaged: {error}") from error


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop paths are unescaped, but Arrow expects percent-encoded URIs.
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
