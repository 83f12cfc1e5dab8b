"""Test corpus builders and reference implementations shared by the operator tests."""

import re
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "a b c\x1cd\x85e",
    "ÉCOLE École école",
    "😀 \0 中文\r\n",
    "x\n\nx\nx \n",
]


def document_table(rows):
    """Build an Arrow table of documents from texts or dicts of column overrides. Ids default to the row index."""
    overrides = [row if isinstance(row, dict) else {"text": row} for row in rows]
    with_defaults = [
        {"doc_id": n, "lang": "en", "source": "web"} | row
        for n, row in enumerate(overrides)
    ]
    with_lengths = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in with_defaults
    ]
    return pa.Table.from_pylist(with_lengths, DOCUMENT_SCHEMA)


def documents(spark, rows):
    """Return ``document_table(rows)`` as a DataFrame with multiple partitions."""
    return spark.createDataFrame(document_table(rows)).repartition(3)


def write_data_dir(path, **tables):
    """Write each Arrow table to ``<name>.parquet`` under ``path`` and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, Path(path) / f"{name}.parquet")
    return str(path)


def read_sample_texts(data_dir):
    """Read the document texts in ``data_dir``, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def generate_words(count, seed):
    """Generate ``count`` synthetic words, including some English stop words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(4, 7)))
        for _ in range(count)
    )
    return [
        rng.choice(["the", "of", "and"]) if n % 6 == 3 else word
        for n, word in enumerate(words)
    ]


def replace_words(words, positions, seed):
    """Return a copy of ``words`` with new words substituted at the given positions."""
    return [
        f"new{seed}x{n}" if n in positions else word for n, word in enumerate(words)
    ]


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def shingles(words):
    """Return the set of 5-word shingles. A shorter, non-empty sequence is a single shingle."""
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def similar_pairs(sets):
    """Return all pairs of keys whose sets have a Jaccard similarity of at least 0.75."""
    return [
        (key_a, key_b)
        for (key_a, a), (key_b, b) in combinations(sets.items(), 2)
        if a
        and 3 * max(len(a), len(b)) <= 4 * min(len(a), len(b))
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
