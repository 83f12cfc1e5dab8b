"""Compute token counts and token ids for documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    BATCH_BYTES,
    Ragged,
    lengths_to_offsets,
    ragged_ranges,
    rebatch_by_size,
    iter_batch_slices,
)
from wardline.llm.bpe import ByteBpe

# BPE merges run once per distinct pre-token in a batch, so larger batches are more efficient.
_BATCH_BYTES = 4 * BATCH_BYTES
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def count_tokens(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, without a shuffle.

    Null and empty texts have zero tokens, and duplicate rows are counted separately. Other columns are preserved,
    but an existing ``n_tokens`` is overwritten. Empty input produces an empty DataFrame. Very long unbroken strings
    are counted exactly, but need one pass per merge rank applied, so 400,000 letters take seconds.
    """

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [
                tokenizer.count(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, _BATCH_BYTES)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn("n_tokens", token_count("text"))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in the
    document's tokens, and its ``ids`` as little-endian uint32. Only a document's first piece can be partially filled.

    A null or empty text produces just ``end_id``. Rows with null or duplicate ids are still processed. Other columns
    are ignored. Empty input produces an empty DataFrame.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            encoded = tokenizer.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], end_id).astype("<u4")
            sizes = encoded.lengths + 1
            pieces = ragged_ranges(np.zeros_like(sizes), -(-sizes // max_tokens))
            ends = (pieces.values + 1) * max_tokens - (-sizes % max_tokens)[
                pieces.owners
            ]
            lengths = np.minimum(ends, max_tokens)
            columns = {
                "doc_id": batch["doc_id"].take(pieces.owners),
                "piece": pieces.values.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged(ids, lengths_to_offsets(lengths))
                .to_binary()
                .cast(pa.binary()),
            }
            yield pa.record_batch(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_partition, _PIECE_SCHEMA
    )
