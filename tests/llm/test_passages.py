import re
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, permutations
from random import Random

from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    document_table,
    documents,
    replace_words,
    generate_words,
    words_of,
)
from tests.support import records, values
from wardline.llm.passages import remove_repeated_passages
from wardline.llm.queries import repeated_passages


def runs_of_lines(text):
    """Return the word-offset spans of each line and of the runs of consecutive lines to compare."""
    counts = [len(words_of(line)) for line in text.split("\n")]
    lines = list(pairwise(accumulate(counts, initial=0)))
    line_bounds = sorted({bound for line in lines for bound in line})
    end = sum(counts)
    runs = {
        (start, next((stop for stop in line_bounds if stop >= start + 50), end))
        for start in line_bounds
    }
    runs.add(
        (max((start for start in line_bounds if start <= end - 50), default=0), end)
    )
    block_bounds = {
        0,
        end,
        *(
            bound
            for start, stop in lines
            if stop - start >= 50
            for bound in (start, stop)
        ),
    }
    runs.update(
        pairwise(sorted(block_bounds)),
        pairwise(
            sorted(block_bounds | {start for start, stop in lines if start == stop})
        ),
    )
    return lines, [(start, stop) for start, stop in runs if stop - start >= 50]


def expand_seed_matches(words, lines, seeds, other_words):
    """Extend seed matches into passages and yield the word positions they cover."""
    other_shingles = corpus.shingles(other_words)
    match_starts = [
        n for n in range(len(words) - 4) if tuple(words[n : n + 5]) in other_shingles
    ]
    seed_hits = [
        ([n for n in match_starts if start <= n <= stop - 5], stop - start - 4)
        for start, stop in seeds
    ]
    anchors = [
        (hits[0], hits[-1] + 5)
        for hits, count in seed_hits
        if 4 * len(hits) >= 3 * count
    ]
    merged_spans = []
    for start, stop in sorted([*anchors, *((n, n + 5) for n in match_starts)]):
        if merged_spans and start <= merged_spans[-1][1] + 5:
            merged_spans[-1][1] = max(merged_spans[-1][1], stop)
        else:
            merged_spans.append([start, stop])
    for start, stop in merged_spans:
        start = next(
            (a for a, b in lines if 0 < start - a <= 5 and start - a < b - start), start
        )
        stop = next(
            (b for a, b in lines if 0 < b - stop <= 5 and b - stop < stop - a), stop
        )
        if stop - start >= 50 and any(
            start <= anchor_start < stop for anchor_start, _ in anchors
        ):
            yield from range(start, stop)


def find_pairwise_overlaps(texts):
    """Map each document pair (a, b) with runs in the same component to the word positions in a that overlap b."""
    words, (lines, runs) = list(map(words_of, texts)), zip(*map(runs_of_lines, texts))
    sets = {
        (doc, run): corpus.shingles(words[doc][slice(*run)])
        for doc in range(len(texts))
        for run in runs[doc]
    }
    components = corpus.reference_components(sets, corpus.similar_pairs(sets))
    members = defaultdict(set)
    seeds = defaultdict(set)
    for (doc, _), component in components.items():
        members[component].add(doc)
    for (doc, run), component in components.items():
        if len(members[component]) > 1:
            seeds[doc].add(run)
    pairs = {pair for docs in members.values() for pair in permutations(docs, 2)}
    return {
        (a, b): set(expand_seed_matches(words[a], lines[a], seeds[a], words[b]))
        for a, b in pairs
    }


def wrapped(words, *widths):
    """Wrap words into lines, cycling through ``widths`` for the number of words per line."""
    offsets = [
        offset
        for offset in accumulate(widths * len(words), initial=0)
        if offset < len(words)
    ]
    return "\n".join(
        " ".join(words[start:stop]) for start, stop in pairwise([*offsets, len(words)])
    )


def brute_force(texts):
    """Return the positions of the repeated words and of the words to remove for each text."""
    groups, paragraphs = defaultdict(list), {}
    for doc, text in enumerate(map(corpus.lower_ascii, texts)):
        words, offset = words_of(text), 0
        for start in range(len(words) - 49):
            groups[" ".join(words[start : start + 50])].append((doc, start, 50))
        for line in map(words_of, text.split("\n")):
            if len(line) >= 50:
                paragraphs[doc, offset, len(line)] = corpus.shingles(line)
            offset += len(line)
    for paragraph, component in corpus.reference_components(
        paragraphs, corpus.similar_pairs(paragraphs)
    ).items():
        groups[component].append(paragraph)
    results = [(set(), set()) for _ in texts]
    for spans in (spans for spans in groups.values() if min(spans)[0] != max(spans)[0]):
        for doc, start, count in spans:
            results[doc][0].update(range(start, start + count))
            if doc != min(spans)[0]:
                results[doc][1].update(range(start, start + count))
    for (doc, other_doc), positions in find_pairwise_overlaps(
        list(map(corpus.lower_ascii, texts))
    ).items():
        results[doc][0].update(positions)
        if doc > other_doc:
            results[doc][1].update(positions)
    return results


def test_paragraphs_and_embedded_passages_match_brute_force(
    spark, data_dir, tmp_path, like_a_cluster
):
    rng = Random(2)
    texts = [*corpus.read_sample_texts(data_dir)[:150], *EDGE_CASE_TEXTS]
    passages = [
        generate_words(count, count) for count in (30, 49, 50, 51, 70, 120, 300)
    ]
    for seed in range(120):
        passage = rng.choice(passages)
        passage = rng.choice(
            [
                passage,
                passage[rng.randrange(20) :],
                replace_words(passage, {25, 70, 110}, seed),
            ]
        )
        word_sep = rng.choice([" ", " ", "\n"])
        section_sep = rng.choice([" ", "\n"])
        padding = [
            " ".join(generate_words(rng.choice([0, 3, 200]), f"{seed}{side}"))
            for side in "ab"
        ]
        texts.append(section_sep.join([padding[0], word_sep.join(passage), padding[1]]))
    long_text = " ".join(generate_words(60_000, 1))
    texts += [
        long_text,
        "x " * 300,
        f"{' '.join(generate_words(90_000, 2))} {long_text[-900:].upper()}",
        "x " * 51,
        texts[3],
    ]

    rows = records(
        repeated_passages(
            spark, write_data_dir(tmp_path, documents=document_table(texts))
        ),
        "doc_id",
    )
    assert len(rows) == len(texts)
    for row, text, (repeated, removed) in zip(rows, texts, brute_force(texts)):
        ranges = [
            range(*map(int, span.split(":")))
            for span in row["removed"].split(",")
            if span
        ]
        assert [position for span in ranges for position in span] == sorted(removed)
        assert (row["has_repeat"], row["n_repeated_words"]) == (
            bool(repeated),
            len(repeated),
        )
        assert row["n_removed_words"] == len(removed)
        assert words_of(row["text"]) == [
            word for n, word in enumerate(words_of(text)) if n not in removed
        ]
        assert removed or row["text"] == text


def test_removes_line_wrapped_near_duplicate_and_preserves_adjacent_lines(spark):
    # The passages and edits are synthetic. No copy shares 50 consecutive words with its original.
    layouts = [
        (120, {30, 60, 100}, [40], [40]),
        (120, {25, 65, 105}, [10], [10]),
        (120, {25, 65, 105}, [1], [1]),
        (120, {25, 65, 105}, [12], [9]),
        (120, {40, 80}, [120], [15]),
        (120, {37, 51, 84}, [47, 13, 49, 3, 8], [47, 13, 49, 3, 8]),
        (82, {3, 4, 41}, [44], [44]),
    ]
    cases = []
    for seed, (count, edits, widths, copy_widths) in enumerate(layouts):
        words = generate_words(count, seed)
        header = f"heading{seed}"
        footer = f"footer{seed}"
        copy = wrapped(replace_words(words, edits, seed), *copy_widths)
        cases += [
            (wrapped(words, *widths),) * 2,
            (f"{header}\n{copy}\n{footer}", f"{header}\n{footer}"),
        ]
    short_passage = wrapped(generate_words(49, "short"), 10)
    cases += [
        (f"{short_passage}\n{wrapped(generate_words(60, seed), 2)}",) * 2
        for seed in "ab"
    ]
    cleaned_df = remove_repeated_passages(documents(spark, [text for text, _ in cases]))
    assert [row["text"] for row in records(cleaned_df, "doc_id")] == [
        text for _, text in cases
    ]


def test_recall_on_injected_near_duplicates(spark, record_property):
    # Limit the random edits so each copy keeps a Jaccard similarity of at least 0.75.
    rng, texts = Random(3), []
    layouts = {
        "own line": lambda *parts: "\n".join(map(" ".join, parts)),
        "wrapped": lambda *parts: "\n".join(
            wrapped(part, rng.randint(6, 14)) for part in parts
        ),
        "inside a line": lambda *parts: " ".join(map(" ".join, parts)),
    }
    cases = [(name, rng.randint(60, 250)) for name in layouts for _ in range(60)]
    for seed, (name, count) in enumerate(cases):
        words = generate_words(count, seed)
        copy = replace_words(
            words, rng.sample(range(count), rng.randint(1, (count - 4) // 35)), seed
        )
        for side, passage in zip("ab", [words, copy]):
            texts.append(
                layouts[name](
                    generate_words(80, f"{seed}{side}"),
                    passage,
                    generate_words(80, f"{side}{seed}"),
                )
            )
    n_removed = [
        n
        for _, n in values(
            remove_repeated_passages(documents(spark, texts)),
            "doc_id",
            "n_removed_words",
        )
    ]
    assert not any(n_removed[::2]) and all(
        n <= count for n, (_, count) in zip(n_removed[1::2], cases)
    )
    detected = Counter(
        name for n, (name, count) in zip(n_removed[1::2], cases) if 2 * n >= count
    )
    record_property("caught of 60", dict(detected))
    # Within a much longer line, only exact matches of at least 50 consecutive words are detected.
    assert (
        min(detected["own line"], detected["wrapped"]) >= 0.9 * 60
        and detected["inside a line"] >= 0.7 * 60
    )


def test_removal_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    words = generate_words(90, 1)
    passage = " ".join(words)
    near_duplicate = " ".join(replace_words(words, {30, 60}, 0))
    unrelated_text = " ".join(generate_words(90, 2))
    cases = [
        (None, passage, passage),
        (1, f"{passage}\n{passage}", f"{passage}\n{passage}"),
        (2, f"é\n{near_duplicate}\nend\n", "é\nend\n"),
        (2, f"é\n{near_duplicate}\nend\n", "é\nend\n"),
        (3, f"{unrelated_text} {passage} end", f"{unrelated_text} end"),
        (3, unrelated_text, unrelated_text),
        (3, None, None),
        (4, passage, ""),
    ]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text, _ in cases]
    )
    cleaned_df = remove_repeated_passages(
        docs.withColumns({name: F.lit("mine") for name in ("spans", "removed")})
    )
    expected_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, _, text in cases]
    )
    columns = ("doc_id", "text", "n_chars", "spans")
    assert values(cleaned_df, *columns) == values(
        expected_df.withColumn("spans", F.lit("mine")), *columns
    )


def test_removal_shuffles_texts_once_above_broadcast_threshold(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("wardline.operators.joins.MAX_BROADCAST_ROWS", 0)
    texts = [" ".join(generate_words(60, seed)) for seed in (1, 1, 2)]
    cleaned_df = repeated_passages(
        spark, write_data_dir(tmp_path, documents=document_table(texts))
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [
        texts[0],
        "",
        texts[2],
    ]
    assert re.search(
        r"ReusedExchange \[[^]]*text", corpus.get_physical_plan(cleaned_df)
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
