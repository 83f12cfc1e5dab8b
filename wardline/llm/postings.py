"""Find hashed keys shared by multiple owners without shuffling one row per key.

Most buckets, anchors and shingles in a corpus occur only once, so there are very many small postings to check. They
are shuffled as one compressed block per batch and shard, with enough shards for each to fit in a task's memory.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import Ragged, lengths_to_offsets, run_start_mask
from wardline.llm.words import splitmix64
from wardline.session import get_shuffle_partitions

# Approximate number of postings a task sorts at a time, both before and after the shuffle.
POSTINGS_PER_BATCH = 400_000

Batches = Iterator[pa.RecordBatch]

_BLOCK_COLUMNS = "shard long, block binary"
_HIT_COLUMNS = "node long, keys array<long>"


def find_shared_keys(keys_df: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``keys`` it shares with another owner. A node's keys may span multiple rows.

    ``keys_df`` must be checkpointed and have the columns ``node`` (long), ``owner`` (long) and ``keys`` (array of long).
    Only ``keys`` may be null, which is treated as empty. Nodes with no shared keys are omitted.

    If a key is already shared within a batch, only one of its postings goes to the key's shard, to match postings from
    other batches. The rest are partitioned by node, so even a hot key present in a third of all rows causes no skew.
    """
    non_empty_df = keys_df.select("node", "owner", "keys").where("size(keys) > 0")
    shards = _shard_count(
        keys_df, non_empty_df.agg(F.sum(F.size("keys"))).first()[0] or 0
    )
    blocks_df = non_empty_df.mapInArrow(partial(_blocks, shards=shards), _BLOCK_COLUMNS)
    return blocks_df.groupBy("shard").applyInArrow(_collect_shared_keys, _HIT_COLUMNS)


def find_shared_derived_keys(
    df: DataFrame, derive_keys: Callable[[Batches], Batches], postings: int
) -> DataFrame:
    """Like ``find_shared_keys``, but compute keys from stored rows with ``derive_keys`` without materializing them.

    ``postings`` is the estimated total key count and only affects shard size. Matches are also shuffled back in blocks,
    so each node gets a single row with its shared keys deduplicated and sorted.
    """
    shards = _shard_count(df, postings)
    blocks_df = df.mapInArrow(
        lambda batches: _blocks(_coalesce_batches(derive_keys(batches)), shards),
        _BLOCK_COLUMNS,
    )
    shared_blocks_df = blocks_df.groupBy("shard").applyInArrow(
        lambda shard: _partition_shared_postings(shard, shards), _BLOCK_COLUMNS
    )
    return shared_blocks_df.groupBy("shard").applyInArrow(
        _collect_distinct_keys, _HIT_COLUMNS
    )


def _shard_count(df: DataFrame, postings: int) -> int:
    return max(
        math.ceil(postings / POSTINGS_PER_BATCH),
        get_shuffle_partitions(df.sparkSession),
    )


def _coalesce_batches(batches: Batches) -> Batches:
    """Merge consecutive batches up to ``POSTINGS_PER_BATCH`` postings to avoid producing small blocks."""
    buffer, buffer_size = [], 0
    for batch in batches:
        batch_size = max(len(batch["keys"].flatten()), batch.num_rows)
        if buffer and buffer_size + batch_size > POSTINGS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
        buffer.append(batch)
        buffer_size += batch_size
    if buffer:
        yield pa.concat_batches(buffer)


def _blocks(batches: Batches, shards: int) -> Batches:
    for batch in batches:
        all_keys = batch["keys"].flatten().to_numpy()
        offsets = lengths_to_offsets(batch["keys"].value_lengths())
        for start in range(0, len(all_keys), POSTINGS_PER_BATCH):
            keys = all_keys[start : start + POSTINGS_PER_BATCH]
            counts = np.diff(offsets.clip(start, start + len(keys)))
            nodes, owners = (
                np.repeat(batch[name].to_numpy(), counts) for name in ("node", "owner")
            )
            is_shared, first_idx = _mark_shared_postings(
                keys, owners, np.zeros(len(keys), bool)
            )
            partition_keys = np.where(is_shared, nodes, keys)
            partition_keys[first_idx] = keys[first_idx]
            yield _partition_postings(
                np.stack([keys, nodes, owners, is_shared]), partition_keys, shards
            )


def _partition_postings(
    postings: np.ndarray, partition_keys: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Hash-partition postings into one compressed block per non-empty shard."""
    shard_ids = (splitmix64(partition_keys.view(np.uint64)) % np.uint64(shards)).astype(
        np.min_scalar_type(shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    blocks = [
        _compress_postings(chunk)
        for chunk in np.split(postings.take(order, axis=1), shard_starts, axis=1)[1:]
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[order[shard_starts]].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _collect_shared_keys(shard: pa.Table) -> pa.Table:
    keys, nodes, _, _ = _filter_shared_postings(shard)
    return _group_keys_by_node(keys, nodes, np.argsort(nodes))


def _partition_shared_postings(shard: pa.Table, shards: int) -> pa.Table:
    _, nodes, _, _ = postings = _filter_shared_postings(shard)
    return pa.Table.from_batches([_partition_postings(postings, nodes, shards)])


def _collect_distinct_keys(shard: pa.Table) -> pa.Table:
    keys, nodes, _, _ = _postings(shard)
    order = np.lexsort((keys, nodes))
    return _group_keys_by_node(
        keys, nodes, order[run_start_mask(nodes[order]) | run_start_mask(keys[order])]
    )


def _group_keys_by_node(
    keys: np.ndarray, nodes: np.ndarray, order: np.ndarray
) -> pa.Table:
    node_starts = np.flatnonzero(run_start_mask(nodes[order]))
    return pa.table(
        {
            "node": nodes[order[node_starts]],
            "keys": Ragged(keys[order], np.append(node_starts, len(order))).to_lists(),
        }
    )


def _postings(shard: pa.Table) -> np.ndarray:
    return np.hstack(
        [_decompress_postings(block) for block in shard["block"].to_pylist()]
    )


def _filter_shared_postings(shard: pa.Table) -> np.ndarray:
    keys, _, owners, known_shared = postings = _postings(shard)
    return postings.compress(
        _mark_shared_postings(keys, owners, known_shared.astype(bool))[0], axis=1
    )


def _mark_shared_postings(
    keys: np.ndarray, owners: np.ndarray, known_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of postings with shared keys, and the index of each key's first posting.

    A key is shared if it has multiple owners or any of its postings is flagged in ``known_shared``.
    """
    order = np.argsort(keys)
    is_key_start = run_start_mask(keys[order])
    owners = owners[order]
    key_starts = np.flatnonzero(is_key_start)
    group_ids = np.cumsum(is_key_start) - 1
    is_shared = np.zeros(len(key_starts), bool)
    posting_mask = np.empty(len(keys), bool)
    is_shared[
        group_ids[known_shared[order] | (run_start_mask(owners) & ~is_key_start)]
    ] = True
    posting_mask[order] = is_shared[group_ids]
    return posting_mask, np.minimum.reduceat(order, key_starts)


def _compress_postings(postings: np.ndarray) -> bytes:
    # Delta-encode first: adjacent postings have similar node and owner ids, so the deltas take only a byte or two.
    return zstandard.compress(np.diff(postings, prepend=0).tobytes(), 1)


def _decompress_postings(block: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(block), np.int64)
        .reshape(4, -1)
        .cumsum(axis=1)
    )
