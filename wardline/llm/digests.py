"""Digests of id sets, for comparing two runs without listing their ids."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import BATCH_ROWS

# Ids that differ only in this many low bits are serialized in the same chunk.
_RUN_BITS = 16


def digest_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the hex ``sha256`` of each binary ``key``'s integer ids, as comma-separated decimals in ascending order.

    Hashing is sequential, so each key's ids are serialized in parallel chunks, which a single task then streams
    through the hash without buffering them. Null ids are skipped.
    """
    id_list = F.array_join(
        F.sort_array(F.collect_list(id_col)).cast("array<string>"), ","
    ).alias("listed")
    chunks = (
        df.dropna(subset=id_col)
        .groupBy(key, F.shiftright(id_col, _RUN_BITS).alias("run"))
        .agg(id_list)
    )
    sorted_chunks = (
        chunks.repartition(key)
        .sortWithinPartitions(key, "run")
        .select(key, F.col("listed").cast("binary"))
    )
    return sorted_chunks.mapInArrow(_digest_runs, "key binary, sha256 string").toDF(
        key, "sha256"
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1])
        for _, id_list in chunks:
            hasher.update(b"," + id_list)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    digests = (
        (key, hash_chunks(chunks)) for key, chunks in groupby(rows, itemgetter(0))
    )
    while output_rows := list(islice(digests, BATCH_ROWS)):
        yield pa.record_batch(
            list(zip(*output_rows)),
            schema=pa.schema({"key": pa.binary(), "sha256": pa.string()}),
        )
