"""Group spelling variants in a corpus by mapping rare words to much more frequent words at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import Ragged, lengths_to_offsets
from wardline.llm.frames import broadcast_or_salted_join, checkpoint_and_cleanup
from wardline.llm.frequency_trie import FrequencyTrie
from wardline.operators.groups import union_all
from wardline.operators.ordering import number_rows
from wardline.session import get_shuffle_partitions

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
# Maximum number of words per trie. The limit is lowered if it exceeds a task's share of the vocabulary.
WORDS_PER_TRIE = 10_000

_MIN_WORDS_PER_TRIE = 1_000
# Approximate number of words a task builds tries for at a time.
_WORDS_PER_BATCH = 100_000
_BATCHES_PER_TASK = 4
# Words of ``length`` or ``length - 1`` characters share a trie if they match outside positions ``low`` to ``high``.
_TRIE_KEY_EXPR = (
    "xxhash64(length, low, high, left(word, low), right(word, length - high))"
)


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Texts are never truncated, null and empty texts produce no words, and duplicate rows are
    processed separately. Other columns are ignored.
    """
    matches = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), 0)
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: int = 10,
    words_per_trie: int = WORDS_PER_TRIE,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's frequency, and ``n_near`` is the number of neighbours that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent neighbour, with ties broken by code-point order, provided
    its frequency ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null. ``root`` is the last word in
    the chain of ``form`` links, or the word itself if it has no form.

    Null and empty words are dropped, duplicate rows count as separate occurrences, and words are never truncated.
    Other columns are ignored. Empty input produces an empty DataFrame.
    """
    if ratio <= 1:
        raise ValueError(
            f"the ratio must exceed 1, or forms could lead in a circle; it is {ratio}"
        )
    eligible_words = occurrences.select("word").where(
        F.length("word") >= max(min_length, 1)
    )
    counts = (
        eligible_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )
    # With this ordering, the best form is the neighbour with the smallest id.
    vocabulary, vocab_size = number_rows(
        checkpoint_and_cleanup(counts), [F.desc("n"), "word"], "id"
    )
    pairs = _find_one_edit_pairs(
        vocabulary.select("id", "word"), vocab_size, words_per_trie
    )
    edges = pairs.selectExpr("stack(2, one, other, other, one) AS (id, near)")
    neighbours = edges.groupBy("id").agg(
        F.count("*").alias("n_near"), F.min("near").alias("best")
    )
    # Words without neighbours fall back to their own id to avoid null join keys.
    with_best = vocabulary.join(neighbours, "id", "left").withColumn(
        "best", F.coalesce("best", "id")
    )
    candidates = with_best.join(
        vocabulary.selectExpr("id AS best", "word AS form", "n AS form_n"), "best"
    )
    form_cols = (
        F.when(F.col("form_n") >= ratio * F.col("n"), F.col(name)).alias(name)
        for name in ("form", "form_n")
    )
    words = checkpoint_and_cleanup(
        candidates.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *form_cols
        )
    )
    roots = words.where("form IS NULL").withColumn("root", F.col("word"))
    variants = _propagate_roots(words.where("form IS NOT NULL"))
    return roots.unionByName(variants).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _find_one_edit_pairs(
    vocabulary: DataFrame, vocab_size: int, words_per_trie: int
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as the ids ``one`` and ``other``."""
    num_tasks = get_shuffle_partitions(vocabulary.sparkSession)
    entries = _partition_into_tries(
        vocabulary,
        min(words_per_trie, max(vocab_size // num_tasks, _MIN_WORDS_PER_TRIE)),
    )
    num_batches = max(
        _BATCHES_PER_TASK * num_tasks, entries.count() // _WORDS_PER_BATCH
    )
    batched = entries.withColumn(
        "batch", F.pmod("trie", F.lit(num_batches))
    ).repartition(num_tasks, "batch")
    return batched.groupBy("batch").applyInArrow(_search_tries, "one long, other long")


def _partition_into_tries(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Replicate words across tries, adding the ``trie`` key and the edit positions to search, ``low`` to ``high``.

    Each trie initially holds all words of two consecutive lengths. Tries with more than ``max_words`` words are
    split: an edit in one half of the range leaves the other half unchanged, so only words that match on that half
    need comparing. Splitting stops at a single position at the latest, where the alphabet size bounds the trie size.
    """
    with_lengths = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS length"
    )
    entries = with_lengths.selectExpr("*", "0 AS low", "length AS high")
    finalized = []
    while True:
        entries = entries.withColumn("trie", F.expr(_TRIE_KEY_EXPR))
        trie_sizes = (
            entries.where("high - low > 1")
            .groupBy("trie")
            .agg(F.count("*").alias("members"))
        )
        oversized_tries = checkpoint_and_cleanup(
            trie_sizes.where(F.col("members") > max_words)
        )
        if oversized_tries.isEmpty():
            return union_all([*finalized, entries])
        flagged = checkpoint_and_cleanup(
            broadcast_or_salted_join(entries, oversized_tries, "trie", "id", "left")
        )
        finalized.append(flagged.where("members IS NULL").drop("members"))
        split_expr = "stack(2, low, int((low + high) div 2), int((low + high) div 2), high) AS (low, high)"
        entries = flagged.where("members IS NOT NULL").selectExpr(
            *with_lengths.columns, split_expr
        )


def _search_tries(entries: pa.Table) -> pa.Table:
    """Build the tries for a batch of entries and return the candidate pairs verified to be at edit distance 1."""
    code_points = np.frombuffer(
        "".join(entries["word"].to_numpy()).encode("utf-32-le"), np.int32
    )
    lengths = pc.utf8_length(entries["word"]).to_numpy()
    ids, tries, max_len, low, high = (
        entries[name].to_numpy() for name in ("id", "trie", "length", "low", "high")
    )
    offsets = lengths_to_offsets(lengths)
    matches = [np.zeros((2, 0), np.int64)]
    for pairs in FrequencyTrie(Ragged(code_points, offsets), tries).candidates():
        # Skip pairs of two shorter words; they are compared in the trie for their own length.
        left, right = np.compress(lengths[pairs[0]] == max_len[pairs[0]], pairs, axis=1)
        prefix_len = _match_lengths(
            code_points, offsets[left], offsets[right], lengths[right], step=1
        )
        suffix_len = _match_lengths(
            code_points,
            offsets[left + 1] - 1,
            offsets[right + 1] - 1,
            lengths[right],
            step=-1,
        )
        is_match = (
            (prefix_len + suffix_len >= lengths[left] - 1)
            & (low[left] <= prefix_len)
            & (prefix_len < high[left])
        )
        matches.append(ids[np.stack([left[is_match], right[is_match]])])
    return pa.table(list(np.concatenate(matches, axis=1)), names=["one", "other"])


def _match_lengths(
    code_points: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching code points from each pair of offsets in direction ``step``, up to ``limits``."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while (active := active[limits[active] > depth]).size:
        active = active[
            code_points[left[active] + step * depth]
            == code_points[right[active] + step * depth]
        ]
        depth += 1
        lengths[active] = depth
    return lengths


def _propagate_roots(variants: DataFrame) -> DataFrame:
    """Propagate roots along ``form`` links until convergence.

    Chains are short because counts grow geometrically along them, and fan-out is low as each form has few neighbours.
    """
    chains = variants.withColumn("root", F.col("form"))
    while True:
        joined = checkpoint_and_cleanup(
            chains.join(
                chains.selectExpr("word AS form", "root AS further"), "form", "left"
            )
        )
        chains = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )
        if joined.where("further != root").isEmpty():
            return chains
