"""SentencePiece encoding via a sharded lookup table of the corpus's distinct words, and decoding.

If no piece crosses the start of a word, a text's token ids are the concatenated ids of its space-prefixed words. Texts
are therefore stored in dictionary-encoded blocks, each holding its distinct words and their positions. Only the words
are shuffled: each goes to the table shard that tokenizes it once for the whole corpus, and its ids are shuffled back.
Even a word that occurs in every text is shuffled only once per block.
"""

import math
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardline.llm.arrays import (
    BATCH_BYTES,
    Ragged,
    lengths_to_offsets,
    rebatch_by_size,
    encode_utf8,
)
from wardline.session import new_work_folder, get_shuffle_partitions
from wardline.sources.layout import TableLayout

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

BLOCK_BYTES = 8 * BATCH_BYTES
# Approximate memory footprint of one lookup table shard.
SHARD_BYTES = 48 * 1024 * 1024

# Per-entry overhead beyond the word and its ids, and the 1-in-N word sampling rate used to estimate the table size.
_ENTRY_BYTES, _SIZING_RATE = 150, 256
_TEXTS_PER_BATCH = 64


class SentencePieceModel:
    """A SentencePiece model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model is rejected unless its normalizer marks every space and the start of the text and changes nothing else,
    and no piece crosses the start of a word. It is serialized with the task closure, so executors need no access to
    the file.
    """

    def __init__(self, path: str | None = None):
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self.content = model_path.read_bytes()
        processor = self.processor()
        probe = "  ".join(map(chr, range(0xD800)))
        if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
            raise ValueError(
                f"{model_path} normalises texts beyond marking their spaces"
            )
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        if SPACE_MARKER not in pieces or any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in pieces
        ):
            raise ValueError(
                f"the pieces of {model_path} can cross the start of a word"
            )

    def processor(self) -> SentencePieceProcessor:
        """Load the model into a new single-threaded processor."""
        return SentencePieceProcessor(model_proto=self.content, num_threads=1)


def encode_texts(
    docs: DataFrame,
    model: SentencePieceModel,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` of its full ``text``, without BOS or EOS.

    With ``decode``, the task that assembles the ids also adds the ``decoded`` column of ``decode_ids``, which avoids a
    second Python worker.

    Null and empty texts have no ids. Every row is encoded, even if its ``doc_id`` is null or duplicated. A text longer
    than ``block_bytes`` gets its own block, and a text without spaces is a single word. Other columns are ignored.
    Empty input produces empty output.
    """
    blocks = _materialize_blocks(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), block_bytes
    )
    sample = blocks.select(F.explode("sample").alias("word")).distinct()
    table_bytes = _SIZING_RATE * (
        sample.agg(F.sum(3 * F.length("word") + _ENTRY_BYTES)).first()[0] or 0
    )
    shards = max(
        math.ceil(table_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    words = blocks.select("block", "words").mapInArrow(
        partial(_partition_words, shards), "block long, shard int, words binary"
    )
    sharded_words = words.repartitionById(shards, "shard")
    encoded_words = sharded_words.mapInArrow(
        partial(_encode_shard_words, model), "block long, shard int, ids binary"
    )
    cogrouped = (
        blocks.drop("sample").groupBy("block").cogroup(encoded_words.groupBy("block"))
    )

    def assemble_block(block: pa.Table, shard_results: pa.Table) -> pa.Table:
        encoded = _assemble_block_ids(shards, block, shard_results)
        if not decode:
            return encoded
        texts = map(partial(_decode, model.processor()), encoded["ids"].chunks)
        return encoded.append_column("decoded", pa.chunked_array(texts))

    return cogrouped.applyInArrow(
        assemble_block,
        "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_ids(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add ``decoded``, the text that SentencePiece decodes from each row's ``ids``. Requires no shuffle.

    A null or empty array decodes to an empty string. An array containing a null or an out-of-vocabulary id decodes to
    null. Arrays of any length are decoded in full. Other columns pass through, but an existing ``decoded`` is replaced.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sub_batches = (
            batch.slice(offset, _TEXTS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _TEXTS_PER_BATCH)
        )
        yield from map(partial(_decode, model.processor()), sub_batches)

    return encoded.withColumn("decoded", decode_batches("ids"))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct words in ``texts``, including leading spaces, and each text as indices into those words."""
    normalized = pc.replace_substring(texts.cast(pa.large_binary()), SPACE_MARKER, " ")
    text_bytes = encode_utf8(
        pc.if_else(
            pc.equal(pc.binary_length(normalized), 0),
            normalized,
            pc.binary_replace_slice(normalized, 0, 0, " "),
        )
    )
    is_space = text_bytes.values == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bytes.bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = Ragged(text_bytes.values, word_offsets).to_binary().dictionary_encode()
    # Give frequent words small indices and break ties lexicographically, so that both outputs compress well.
    word_counts = pa.table(
        {"word": encoded.dictionary, "n": np.bincount(encoded.indices)}
    )
    order = pc.sort_indices(word_counts, [("n", "descending"), ("word", "ascending")])
    word_indices = np.argsort(order).astype(np.int32)[encoded.indices]
    return encoded.dictionary.take(order), Ragged(
        word_indices, np.searchsorted(word_offsets, text_bytes.bounds)
    )


def _materialize_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize the blocks in the shared directory, bucketed by block id so the cogroup shuffles only the token ids."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, block_bytes):
            words, positions = dictionary_encode_words(batch["text"])
            sample = words.filter(_hash_words(words) % _SIZING_RATE == 0).cast(
                pa.binary()
            )
            columns = {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "words": [_compress_ragged(encode_utf8(words))],
                "positions": [_compress_ragged(positions)],
                "sample": pa.ListArray.from_arrays([0, len(sample)], sample),
            }
            yield pa.record_batch(columns)
        # Later stages reuse this worker, and Arrow's pool would otherwise retain the memory allocated for the texts.
        pa.default_memory_pool().release_unused()

    spark = docs.sparkSession
    blocks = docs.mapInArrow(
        build_blocks,
        "doc_ids array<long>, words binary, positions binary, sample array<binary>",
    )
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    layout = TableLayout(bucketed_by=["block"], buckets=get_shuffle_partitions(spark))
    blocks_dir = new_work_folder(spark, "blocks")
    return layout.scan(
        spark,
        blocks_dir,
        layout.write(blocks_with_id, blocks_dir),
        blocks_with_id.schema,
    )


def _partition_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, compressed in zip(batch["block"].to_pylist(), batch["words"]):
            words = _decompress_ragged(compressed.as_py(), np.uint8)
            shard_ids = _hash_words(words.to_binary()) % shards
            order = np.argsort(shard_ids, kind="stable")
            used_shards, starts = np.unique(shard_ids[order], return_index=True)
            shard_words = pa.array(
                [
                    _compress_ragged(words.take(indices))
                    for indices in np.split(order, starts)[1:]
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                {
                    "block": np.full(len(used_shards), block_id),
                    "shard": used_shards.astype(np.int32),
                    "words": shard_words,
                }
            )


def _encode_shard_words(
    model: SentencePieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode the words assigned to one shard, caching each word's token ids the first time it is seen."""
    processor = model.processor()
    # The model adds its own leading space marker, so one space is stripped from each word before encoding.
    # A lone space would become empty, so seed the cache with it.
    cache = {b" ": np.int32(processor.piece_to_id(SPACE_MARKER)).tobytes()}

    def encode_words(compressed: bytes) -> bytes:
        words = (
            _decompress_ragged(compressed, np.uint8)
            .to_binary()
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        if uncached_words := [word for word in words if word not in cache]:
            pieces = processor.encode([word[1:] for word in uncached_words])
            ids = Ragged(
                np.fromiter(chain.from_iterable(pieces), np.int32),
                lengths_to_offsets(list(map(len, pieces))),
            )
            cache.update(
                zip(uncached_words, ids.to_binary().to_numpy(zero_copy_only=False))
            )
        id_bytes = encode_utf8(
            pa.array([cache[word] for word in words], pa.large_binary())
        )
        return _compress_ragged(
            Ragged(id_bytes.values.view(np.int32), id_bytes.bounds // 4)
        )

    for batch in batches:
        encoded_words = pa.array(
            [encode_words(compressed.as_py()) for compressed in batch["words"]],
            pa.binary(),
        )
        yield batch.drop_columns("words").append_column("ids", encoded_words)


def _assemble_block_ids(
    shards: int, block: pa.Table, shard_results: pa.Table
) -> pa.Table:
    """Build the token ids of each text in a block by replacing every word occurrence with that word's ids."""
    words = _decompress_ragged(block["words"][0].as_py(), np.uint8)
    positions = _decompress_ragged(block["positions"][0].as_py(), np.int32)
    encoded_shards = [
        _decompress_ragged(compressed, np.int32)
        for compressed in shard_results.sort_by("shard")["ids"].to_pylist()
    ]
    empty = np.zeros(0, np.int32)
    lengths = np.concatenate([empty, *(shard.lengths for shard in encoded_shards)])
    lookup_table = Ragged(
        np.concatenate([empty, *(shard.values for shard in encoded_shards)]),
        lengths_to_offsets(lengths),
    )
    # The shard results are in the order in which ``_partition_words`` emitted the words.
    word_to_entry = np.argsort(
        np.argsort(_hash_words(words.to_binary()) % shards, kind="stable")
    )
    id_chunks = []
    for start in range(0, len(positions.bounds) - 1, _TEXTS_PER_BATCH):
        offsets = positions.bounds[start : start + _TEXTS_PER_BATCH + 1]
        ids = lookup_table.take(
            word_to_entry[positions.values[offsets[0] : offsets[-1]]]
        )
        id_chunks.append(
            Ragged(ids.values, ids.bounds[offsets - offsets[0]]).to_lists()
        )
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "ids": pa.chunked_array(id_chunks)}
    )


def _decode(processor: SentencePieceProcessor, lists: pa.ListArray) -> pa.Array:
    def decode(ids: np.ndarray) -> str | None:
        return (
            processor.decode(ids.tolist())
            if np.all((ids >= 0) & (ids < processor.get_piece_size()))
            else None
        )

    ids = lists.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(lists.value_lengths().fill_null(0))
    return pa.array(
        [decode(ids[start:stop]) for start, stop in pairwise(offsets)], pa.string()
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def _compress_ragged(rows: Ragged) -> bytes:
    """Compress ragged rows into one value. Integers are split into byte planes, since most high-order bytes are zero."""
    lengths = rows.lengths.astype(np.int32)
    planes = (
        array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
        for array in (lengths, rows.values)
    )
    return zstandard.compress(b"".join([len(lengths).to_bytes(4), *planes]))


def _decompress_ragged(compressed: bytes, value_dtype: type[np.integer]) -> Ragged:
    def merge_byte_planes(planes: np.ndarray, dtype: type[np.integer]) -> np.ndarray:
        return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)

    content = zstandard.decompress(compressed)
    lengths, values = np.split(
        np.frombuffer(content, np.uint8)[4:], [4 * int.from_bytes(content[:4])]
    )
    return Ragged(
        merge_byte_planes(values, value_dtype),
        lengths_to_offsets(merge_byte_planes(lengths, np.int32)),
    )
