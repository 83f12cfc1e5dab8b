"""Near-duplicate document detection and removal with MinHash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import Ragged, rebatch_by_size
from wardline.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    checkpoint_and_cleanup,
)
from wardline.llm.minhash import SKETCH_COLUMNS, MinHash
from wardline.llm.picking import split_by_ids
from wardline.llm.similar_sets import group_similar_sets
from wardline.llm.words import split_words
from wardline.operators.groups import first_per_key


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each text is ASCII-lowercased and converted to a set of word shingles; a text with too few words is one shingle.
    Candidate pairs come from the MinHash buckets and are verified against the full sets. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``.

    Texts that are null or have no words never match. Neither do rows with a null id, which are kept and have no
    component. Rows that share an id are versions of one document and share their matches and result. Very long texts
    are shingled and compared in full, using tens of times their size in memory. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")

    def build_shingle_sets(batch: pa.RecordBatch) -> Ragged:
        word_hashes = split_words(batch["text"]).hashes
        return minhash.shingle_sets(
            word_hashes.values, word_hashes.bounds[:-1], word_hashes.lengths
        )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {"node": batch["node"], **minhash.sketches(build_shingle_sets(batch))}
            )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            hashes, bounds = build_shingle_sets(batch)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": Ragged(hashes.view(np.int64), bounds).to_lists(),
                }
            )

    def load_shingle_sets(nodes: DataFrame) -> DataFrame:
        return split_by_ids(texts, nodes).listed.mapInArrow(
            compute_shingles, "node long, shingles array<long>"
        )

    sketches = checkpoint_and_cleanup(
        texts.mapInArrow(compute_sketches, f"node long, {SKETCH_COLUMNS}")
    )
    components = group_similar_sets(sketches, load_shingle_sets, minhash.min_percent)
    return sketches.join(components, "node", "left").selectExpr(
        "node AS doc_id",
        "n_shingles",
        "coalesce(component, node) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` component, with all columns unchanged.

    If several rows share a kept id, the one whose text sorts first is retained. Rows with a null id are all retained.
    """
    id_counts = (
        find_near_duplicates(docs, minhash)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = checkpoint_and_cleanup(id_counts.where("NOT kept OR count > 1"))
    aliased = alias_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    unaffected_rows = split_by_ids(aliased, affected_ids.select("doc_id")).others
    duplicate_id_rows = split_by_ids(
        aliased, affected_ids.where("kept").select("doc_id")
    ).listed
    return restore_input_columns(
        unaffected_rows.unionByName(
            first_per_key(duplicate_id_rows, ["doc_id"], ["text"])
        ),
        docs,
        [],
    )
