"""Passages that repeat across documents: near-duplicate lines by MinHash, and exact copies of any run of words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    BATCH_BYTES,
    Ragged,
    lengths_to_offsets,
    ragged_ranges,
    rebatch_by_size,
    run_start_mask,
    iter_batch_slices,
)
from wardline.llm.frames import (
    salted_join,
    restore_input_columns,
    alias_input_columns,
    checkpoint_and_cleanup,
    with_text,
)
from wardline.llm.line_runs import extend_passages, line_offsets, find_line_runs
from wardline.llm.minhash import SKETCH_COLUMNS, MinHash
from wardline.llm.picking import split_by_ids
from wardline.llm.postings import find_shared_derived_keys, find_shared_keys
from wardline.llm.similar_sets import group_similar_sets
from wardline.llm.words import WHITESPACE, make_ngram_hasher, split_words
from wardline.operators.joins import broadcast_if_small

# Unrelated paragraphs hardly ever share a shingle, so short bands reach a high recall with few buckets.
PARAGRAPH_MINHASH = MinHash(band_rows=3, miss_rate=1e-4)
MIN_WORDS = 50

_SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"
_OUTCOME_TYPE = f"struct<text: string, n_repeated_words: long, n_removed_words: long, removed: {_SPANS_TYPE}>"
# Where a run of words lies. The version tells apart rows that share an id.
_LOCATION_COLUMNS = ["doc_id", "version", "first_word", "n_words"]
_LOCATION_SCHEMA = ", ".join(f"{name} long" for name in _LOCATION_COLUMNS)
# Runs of very short lines overlap many times, so a task takes about so many of their words at a time.
_WORDS_PER_BATCH = BATCH_BYTES // 4
# Prose has a bucket or an anchor for about so many bytes. Very short lines have a few times as many.
_BYTES_PER_KEY = 16
# The nodes of paragraphs lie below this, and those of runs of several lines above.
_PARAGRAPH_ID_LIMIT = 2**62


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, minhash: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Cut each repeated passage of at least ``min_words`` words from every ``text`` but that with the smallest id.

    A paragraph is a line. Those that share a MinHash bucket are confirmed on their full shingle sets, and each
    component of similar paragraphs stays only in its first document. Shorter lines are joined with their neighbours
    into runs of enough words, which are matched in the same way and grown into whole passages. A passage that was
    pasted into the middle of a line is no run of lines; it is found if its words are equal.

    Adds ``n_repeated_words``, which counts first occurrences too, ``n_removed_words``, and the ``removed`` runs
    of words, from 0 in the original text. Repeats within one document stay. Null and empty texts and rows with a
    null id pass unchanged, and so do other columns, unless a result has their name. Rows that share an id never
    remove anything from each other. A very long text is searched whole. An empty table gives an empty one.
    ``docs`` is read several times, and a lost task must find its rows in the same order, so give it a stored table.
    """
    version = F.xxhash64("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), version.alias("version"), "text"
    ).where("doc_id IS NOT NULL")
    suspects = _find_candidate_texts(texts, min_words, minhash)
    spans = _find_similar_passages(suspects, min_words, minhash).unionByName(
        _find_duplicate_windows(suspects, min_words)
    )
    span = F.struct("first_word", "n_words", "first_document")
    found = checkpoint_and_cleanup(
        spans.groupBy("doc_id", "version").agg(F.collect_set(span).alias("spans"))
    )

    rows = alias_input_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    affected = broadcast_if_small(found.select("doc_id"))
    unchanged = F.expr(f"cast(struct(text, 0, 0, array()) AS {_OUTCOME_TYPE})")
    rewritten = F.arrow_udf(_remove_spans_in_batches, _OUTCOME_TYPE)("text", "spans")
    # With equal inputs, the two joins share one shuffle of the texts if they need any.
    named = rows.where("doc_id IS NOT NULL")
    clean = named.join(affected, "doc_id", "left_anti").unionByName(
        rows.where("doc_id IS NULL")
    )
    versioned = named.join(affected, "doc_id", "left_semi").withColumn(
        "version", version
    )
    touched = versioned.join(found, ["doc_id", "version"], "left").withColumn(
        "outcome", rewritten
    )
    both = clean.withColumn("outcome", unchanged).unionByName(
        touched.drop("version", "spans")
    )
    results = restore_input_columns(
        both,
        docs,
        [f"outcome.{name}" for name in both.schema["outcome"].dataType.names],
    )
    return with_text(results, F.col("text"))


def _find_candidate_texts(
    texts: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """Each text that shares a bucket of a run of lines or an anchor with another document, once, with those ``keys``.

    This is the one search through all texts. Most of them share nothing, and nothing of those is stored.
    """

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"])
            ids = batch["doc_id"].to_numpy()
            anchors = _window_anchors(words.hashes, min_words)
            yield pa.record_batch(
                {
                    "node": ids,
                    "owner": ids,
                    "keys": anchors.where(_anchor_change_mask(anchors)).to_lists(),
                }
            )
            first, n_words, _ = find_line_runs(words, min_words)
            for part in _batch_run_indices(n_words):
                owners = ids[
                    np.searchsorted(words.hashes.bounds, first[part], "right") - 1
                ]
                buckets = minhash.buckets(
                    minhash.shingle_sets(
                        words.hashes.values, first[part], n_words[part]
                    )
                )
                # Runs that overlap have many buckets in common, which their document needs only once.
                fresh = (buckets != np.roll(buckets, 1, axis=0)) | run_start_mask(
                    owners
                )[:, None]
                keys = Ragged(buckets[fresh], lengths_to_offsets(fresh.sum(axis=1)))
                yield pa.record_batch(
                    {"node": owners, "owner": owners, "keys": keys.to_lists()}
                )

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    hits = find_shared_derived_keys(
        texts.select("doc_id", "text"), list_keys, size // _BYTES_PER_KEY
    )
    listed = checkpoint_and_cleanup(hits.withColumnRenamed("node", "doc_id"))
    picked = split_by_ids(texts, listed.select("doc_id")).listed
    return checkpoint_and_cleanup(
        picked.join(listed.hint("merge"), "doc_id").dropDuplicates(
            ["doc_id", "version"]
        )
    )


def _sketch_line_runs(
    suspects: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """The sketch of each run of lines that shares a bucket with another document, numbered as a ``node``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"])
            shared = batch["keys"].flatten()
            first, n_words, n_lines = find_line_runs(words, min_words)
            for part in _batch_run_indices(n_words):
                places = _build_location_columns(
                    batch, words.hashes, first[part], n_words[part]
                ) | {"n_lines": n_lines[part]}
                sketches = minhash.sketches(
                    minhash.shingle_sets(
                        words.hashes.values, first[part], n_words[part]
                    )
                )
                hits = _is_in(sketches["buckets"].flatten(), shared).reshape(
                    -1, minhash.bands
                )
                yield pa.record_batch(places | sketches).filter(
                    pa.array(hits.any(axis=1))
                )

    runs = suspects.mapInArrow(
        sketch, f"{_LOCATION_SCHEMA}, n_lines long, {SKETCH_COLUMNS}"
    )
    node = F.monotonically_increasing_id() + F.expr(
        f"if(n_lines = 1, 0, {_PARAGRAPH_ID_LIMIT})"
    )
    return checkpoint_and_cleanup(runs.withColumn("node", node).drop("n_lines"))


def _is_in(keys: pa.Array, shared: pa.Array) -> np.ndarray:
    return pc.is_in(keys, shared).to_numpy(zero_copy_only=False)


def _batch_run_indices(n_words: np.ndarray) -> list[np.ndarray]:
    """The numbers of all runs, in at least one portion."""
    return np.split(
        np.arange(len(n_words)),
        np.flatnonzero(np.diff(np.cumsum(n_words) // _WORDS_PER_BATCH)) + 1,
    )


def _find_similar_passages(
    suspects: DataFrame, min_words: int, minhash: MinHash
) -> DataFrame:
    """The near copies that several documents have, and whether each lies in the ``first_document`` of those."""
    texts = suspects.drop("keys")
    runs = _sketch_line_runs(suspects, min_words, minhash)
    similar = _find_similar_runs(texts, runs, minhash)
    paragraphs = similar.where("component < 0").select(
        *_LOCATION_COLUMNS, "first_document"
    )
    seeds = similar.where("component >= 0")
    return paragraphs.unionByName(
        _extend_runs_to_passages(
            texts, seeds, _build_hub_pairs(seeds, runs), min_words, minhash
        )
    )


def _filter_by_shared_keys(places: DataFrame, keys: str) -> DataFrame:
    """Those of the checkpointed ``places``, each a ``node``, that share one of their ``keys`` with another document."""
    hits = find_shared_keys(
        places.selectExpr("node", "doc_id AS owner", f"{keys} AS keys")
    )
    return checkpoint_and_cleanup(
        split_by_ids(
            places, checkpoint_and_cleanup(hits.select("node").distinct())
        ).listed
    )


def _find_similar_runs(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """The sketches whose ``component`` spans documents, and whether each lies in the ``first_document`` of those.

    Overlapping runs can chain unrelated paragraphs together. So a paragraph is also in a second component, which is
    negative and holds only paragraphs.
    """

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"]).hashes
            first, n_words, nodes = _flatten_runs(batch, words)
            for part in _batch_run_indices(n_words):
                sets = minhash.shingle_sets(words.values, first[part], n_words[part])
                shingles = Ragged(sets.values.view(np.int64), sets.bounds)
                yield pa.record_batch(
                    {"node": nodes[part], "shingles": shingles.to_lists()}
                )

    def load_sets(nodes: DataFrame) -> DataFrame:
        wanted = sketches.select(*_LOCATION_COLUMNS, "node").join(
            nodes.hint("merge"), "node", "left_semi"
        )
        sources = _join_runs_to_texts(
            texts, wanted, F.struct("first_word", "n_words", "node")
        )
        return sources.mapInArrow(spell_out, "node long, shingles array<long>")

    groups = group_similar_sets(
        sketches, load_sets, minhash.min_percent, twins_below=_PARAGRAPH_ID_LIMIT
    )
    ends = groups.select(
        F.explode(F.array("node", "component")).alias("node"), "component"
    )
    nodes = ends.selectExpr("greatest(node, ~node) AS node", "component").distinct()
    members = sketches.select(*_LOCATION_COLUMNS, "digest", "node").join(
        nodes.hint("merge"), "node"
    )
    return checkpoint_and_cleanup(
        _filter_cross_document(members, "component").drop("least", "members")
    )


def _join_runs_to_texts(texts: DataFrame, runs: DataFrame, run: Column) -> DataFrame:
    """Each text that has any of the runs, with a list of its ``runs``."""
    listed = runs.groupBy("doc_id", "version").agg(F.collect_set(run).alias("runs"))
    return texts.join(listed.hint("merge"), ["doc_id", "version"])


def _flatten_runs(batch: pa.RecordBatch, words: Ragged) -> list[np.ndarray]:
    """The fields of all ``runs`` of a batch. The first is their first word, counted from the start of the batch."""
    first, *others = (field.to_numpy() for field in batch["runs"].flatten().flatten())
    return [
        first + np.repeat(words.bounds[:-1], batch["runs"].value_lengths()),
        *others,
    ]


def _build_hub_pairs(runs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each text of the similar ``runs``, with the first document of its component in each bucket as ``hub_doc_id``.

    Equal runs have the same buckets, so only one of them looks up the hubs, and hands them on to the others.
    """
    least = [F.min(name).alias(name) for name in ("node", "doc_id", "component")]
    kinds = checkpoint_and_cleanup(
        runs.groupBy("digest").agg(*least, F.count("*").alias("members"))
    )
    sketched = kinds.join(sketches.select("node", "buckets").hint("merge"), "node")
    banded = sketched.select(
        "node", "doc_id", "component", F.explode("buckets").alias("bucket")
    )
    postings = banded.select(
        "node", "doc_id", F.xxhash64("component", "bucket").alias("bucket")
    )
    earlier = _filter_cross_document(postings, "bucket").where("NOT first_document")
    led = earlier.groupBy("node", "least").count().groupBy("node")
    found = led.agg(
        F.collect_list("least").alias("hubs"), F.sum("count").alias("n_led")
    )
    # In a bucket that no earlier document leads, the hub is the first of the equal runs themselves.
    hubs = "if(n_led <=> size(buckets), hubs, array_append(coalesce(hubs, array()), doc_id)) AS hubs"
    listed = sketched.join(found.hint("merge"), "node", "left").selectExpr(
        "digest", hubs
    )
    handed = salted_join(runs, listed.hint("merge"), "digest", "doc_id", sizes=kinds)
    pairs = handed.select("doc_id", "version", F.explode("hubs").alias("hub_doc_id"))
    return checkpoint_and_cleanup(pairs.where("doc_id != hub_doc_id").distinct())


def _extend_runs_to_passages(
    texts: DataFrame,
    runs: DataFrame,
    pairs: DataFrame,
    min_words: int,
    minhash: MinHash,
) -> DataFrame:
    """The passages around similar runs, from comparing the two texts of each of the ``_hub_pairs``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = minhash.shingle_words
        for batch in (
            batch[part]
            for batch in rebatch_by_size(batches)
            for part in iter_batch_slices(batch["hub_text"])
        ):
            both = {
                name: pa.concat_arrays([batch[name], batch[f"hub_{name}"]])
                for name in columns
            }
            words = split_words(both["text"])
            n_pairs = batch.num_rows
            bounds = words.hashes.bounds
            lines = line_offsets(words)
            starts = ragged_ranges(
                bounds[:-1], np.maximum(words.hashes.lengths - size + 1, 0)
            )
            shingles = np.split(
                make_ngram_hasher(words.hashes.values)(starts.values, size),
                starts.bounds[1:-1],
            )
            ends = both["runs"].flatten().flatten().to_numpy().reshape(-1, 2)
            seeds, tops = np.split(
                ends, np.cumsum(both["runs"].value_lengths())
            ), np.searchsorted(lines, bounds)
            found = []
            for row, own in enumerate(shingles):
                other = np.sort(shingles[row - n_pairs])
                shared = np.flatnonzero(
                    other.searchsorted(own) != other.searchsorted(own, "right")
                )
                own_lines = lines[tops[row] : tops[row + 1] + 1] - bounds[row]
                found += [
                    (row, *span)
                    for span in extend_passages(
                        shared, own_lines, seeds[row], min_words, minhash
                    )
                ]
            rows, first, n_words = np.array(found, np.int64).reshape(-1, 3).T.copy()
            values = [
                both["doc_id"].take(rows),
                both["version"].take(rows),
                first,
                n_words,
                rows >= n_pairs,
            ]
            yield pa.record_batch(values, names=[*_LOCATION_COLUMNS, "first_document"])

    columns = ["doc_id", "version", "text", "runs"]
    seeded = _join_runs_to_texts(
        texts, runs, F.expr("array(first_word, first_word + n_words)")
    )
    hubs = seeded.select(*(F.col(name).alias(f"hub_{name}") for name in columns))
    degrees = pairs.groupBy("hub_doc_id").agg(F.count("*").alias("members"))
    paired = salted_join(
        pairs.join(seeded, ["doc_id", "version"]),
        hubs,
        "hub_doc_id",
        "doc_id",
        sizes=degrees,
    )
    return checkpoint_and_cleanup(
        paired.mapInArrow(compare, f"{_LOCATION_SCHEMA}, first_document boolean")
    )


def _build_location_columns(
    batch: pa.RecordBatch, words: Ragged, first: np.ndarray, n_words: np.ndarray
) -> dict:
    rows = np.searchsorted(words.bounds, first, "right") - 1
    owners = {name: batch[name].take(rows) for name in ("doc_id", "version")}
    return owners | {"first_word": first - words.bounds[rows], "n_words": n_words}


def _filter_cross_document(occurrences: DataFrame, key: str) -> DataFrame:
    """The occurrences of each key that several documents have, and whether they lie in its ``first_document``."""
    extent = (
        F.min("doc_id").alias("least"),
        F.max("doc_id").alias("greatest"),
        F.count("*").alias("members"),
    )
    shared = checkpoint_and_cleanup(
        occurrences.groupBy(key)
        .agg(*extent)
        .where("least != greatest")
        .drop("greatest")
    )
    return salted_join(occurrences, shared, key, "doc_id").withColumn(
        "first_document", F.expr("doc_id = least")
    )


def _find_duplicate_windows(suspects: DataFrame, min_words: int) -> DataFrame:
    """The runs of ``min_words`` words that several documents have, with the columns of ``_similar_passages``.

    Listing every window would shuffle more than the corpus. Instead, each window is represented by the least hash
    of the shorter runs inside it, its anchor, and the consecutive windows with one anchor form a stretch. Equal
    windows have equal anchors, so only stretches with a shared anchor matter. Equal stretches are settled whole,
    and only the windows of the others are listed and compared one by one.
    """

    def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"]).hashes
            anchors = _window_anchors(words, min_words)
            starts = ragged_ranges(words.bounds[:-1], anchors.lengths).values
            bounds = np.append(
                np.flatnonzero(_anchor_change_mask(anchors)), len(starts)
            )
            shared = np.flatnonzero(
                _is_in(pa.array(anchors.values[bounds[:-1]]), batch["keys"].flatten())
            )
            first = starts[bounds[shared]]
            n_words = np.diff(bounds)[shared] + min_words - 1
            hashes = make_ngram_hasher(words.values)(first, n_words).view(np.int64)
            yield pa.record_batch(
                _build_location_columns(batch, words, first, n_words)
                | {"stretch": hashes}
            )

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"]).hashes
            first, n_words = _flatten_runs(batch, words)
            starts = ragged_ranges(first, n_words - min_words + 1)
            windows = Ragged(
                make_ngram_hasher(words.values)(starts.values, min_words).view(
                    np.int64
                ),
                starts.bounds,
            )
            yield pa.record_batch(
                _build_location_columns(batch, words, first, n_words)
                | {"windows": windows.to_lists()}
            )

    stretches = checkpoint_and_cleanup(
        suspects.mapInArrow(find_stretches, f"{_LOCATION_SCHEMA}, stretch long")
    )
    whole = checkpoint_and_cleanup(
        _filter_cross_document(stretches, "stretch").select(
            *_LOCATION_COLUMNS, "first_document"
        )
    )
    unsettled = stretches.join(
        whole.where("NOT first_document"), _LOCATION_COLUMNS, "left_anti"
    )
    sources = _join_runs_to_texts(
        suspects.drop("keys"), unsettled, F.struct("first_word", "n_words")
    )
    rest = sources.mapInArrow(list_windows, f"{_LOCATION_SCHEMA}, windows array<long>")
    contested = _filter_by_shared_keys(
        checkpoint_and_cleanup(
            rest.withColumn("node", F.monotonically_increasing_id())
        ),
        "windows",
    )
    steps = contested.selectExpr(
        *_LOCATION_COLUMNS, "posexplode(windows) AS (step, window)"
    )
    equal = _filter_cross_document(
        steps.selectExpr("doc_id", "version", "first_word + step AS start", "window"),
        "window",
    )
    # Windows that start in the same block of ``min_words`` words overlap, so they make one span.
    blocks = equal.groupBy(
        "doc_id", "version", "first_document", F.expr(f"start div {min_words}")
    )
    spans = blocks.agg(
        F.min("start").alias("first_word"),
        F.expr(f"max(start) - min(start) + {min_words} AS n_words"),
    )
    return whole.unionByName(spans.select(*whole.columns))


def _window_anchors(words: Ragged, min_words: int) -> Ragged:
    """For each window of each text, the least hash of the runs inside it that are a third as long."""
    anchor_words = max(min_words // 3, 1)
    starts = np.arange(max(len(words.values) - anchor_words + 1, 0))
    least = make_ngram_hasher(words.values)(starts, anchor_words).view(np.int64)
    covered = anchor_words
    while covered < min_words:
        step = min(covered - anchor_words + 1, min_words - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    windows = ragged_ranges(
        words.bounds[:-1], np.maximum(words.lengths - min_words + 1, 0)
    )
    return Ragged(least[windows.values], windows.bounds)


def _anchor_change_mask(anchors: Ragged) -> np.ndarray:
    """Marks the windows that begin a stretch."""
    changes = run_start_mask(anchors.values)
    changes[anchors.bounds[:-1][anchors.lengths > 0]] = True
    return changes


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        yield pa.concat_arrays(
            [
                _remove_spans(texts[part], spans[part])
                for part in iter_batch_slices(texts)
            ]
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the words that the spans of later occurrences cover."""
    words, flat = split_words(texts), spans.flatten()
    bounds = words.hashes.bounds
    first = flat.field("first_word").to_numpy() + np.repeat(
        bounds[:-1], spans.value_lengths().fill_null(0)
    )
    stop = first + flat.field("n_words").to_numpy()
    later = ~flat.field("first_document").to_numpy(zero_copy_only=False)

    def covered(first: np.ndarray, stop: np.ndarray) -> Ragged:
        depth = np.cumsum(
            np.bincount(first, minlength=bounds[-1] + 1)
            - np.bincount(stop, minlength=bounds[-1] + 1)
        )
        return Ragged(np.arange(bounds[-1]), bounds).where(depth[:-1] > 0)

    repeated = covered(first, stop)
    removed = covered(first[later], stop[later])
    begins = _anchor_change_mask(
        Ragged(removed.values - np.arange(len(removed.values)), removed.bounds)
    )
    runs = removed.where(begins)
    run_words = np.diff(np.append(np.flatnonzero(begins), len(begins)))
    gaps = np.stack(
        [words.starts[runs.values], words.ends[runs.values + run_words - 1]], axis=1
    )
    data = words.text.values.tobytes()
    edges = words.text.bounds
    cleaned = [
        _remove_byte_ranges(
            data,
            edges[row],
            edges[row + 1],
            gaps[runs.bounds[row] : runs.bounds[row + 1]].tolist(),
        )
        for row in range(len(texts))
    ]
    run_fields = pa.StructArray.from_arrays(
        [runs.values - bounds[runs.owners], run_words], ["first_word", "n_words"]
    )
    fields = {
        "text": pa.array(
            cleaned, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        ),
        "n_repeated_words": repeated.lengths,
        "n_removed_words": removed.lengths,
        "removed": pa.ListArray.from_arrays(runs.bounds.astype(np.int32), run_fields),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _remove_byte_ranges(
    data: bytes, start: int, stop: int, gaps: list[list[int]]
) -> bytes:
    """A text without its gaps. What was on either side of one is joined by a line break if there was one."""
    cuts = [start, *(edge for gap in gaps for edge in gap), stop]
    kept, separator = bytearray(), b""
    for number, (first, last) in enumerate(zip(cuts[::2], cuts[1::2])):
        part = data[first:last]
        body = part.lstrip(WHITESPACE) if number else part
        if body and kept:
            kept += b"\n" if b"\n" in separator + part[: -len(body)] else b" "
        if number < len(gaps):
            body = body.rstrip(WHITESPACE)
            separator = data[first + len(part.rstrip(WHITESPACE)) : gaps[number][1]]
        kept += body
    return bytes(kept)
