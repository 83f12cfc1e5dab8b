"""Test the block-based CSV reader. The malformed files and the identity number are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import largest_task_share, records, table, values
from wardline.session import materialize
from wardline.sources import landing
from wardline.sources.large_csv import LargeCsvFiles

# Several of these fields contain lines that would parse as valid records if unquoted.
FIELDS = [
    "",
    "x",
    "é ",
    "NA",
    '5" tall',
    '"a,b"',
    '"\n"',
    '"\r\n\n"',
    '"1,2\n3,4\n,"',
    '"""\n"""',
    '"q"tail',
    "r\rr",
]
EDGE_CASE_FILES = {
    "empty.csv": b"",
    "blank.csv": b"\n\r\n\n",
    "mark only.csv": b"\xef\xbb\xbf",
    "header only.csv": b"a,b",
    "envío +1% [2].csv": b'\xef\xbb\xbf\n"c",a,a\r\n1,2,3\r\n\r\n4',
    "broken header.csv": b'"x\ny",b\n1,2\n',
    "latin.csv": b"a\n" + b"1\n" * 40 + b'"\xe9\n' + b"1\n" * 40,
    "unclosed.csv": b'a,b\n1,"2\n' + b"3,4\n" * 40,
    "too wide.csv": b"a,b\n" + b"1,2\n" * 40 + b'1,"\n",3\n',
    "notes.txt": b"a\n1\n",
}


def generate_random_csv(rng):
    rows = [
        ",".join(rng.choices(FIELDS, k=rng.randrange(4)))
        for _ in range(rng.randrange(12))
    ]
    text = "".join(row + rng.choice(["\n", "\r\n"]) for row in ["a,b,c", *rows])
    quote_offset = rng.randrange(len(text))
    return (
        text[:quote_offset] + '"' * (rng.random() < 0.4) + text[quote_offset:]
    ).encode()


def write_files(directory, contents):
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return str(directory)


def with_file_basename(df):
    return df.withColumn("file_key", F.substring_index("file_key", "/", -1))


@pytest.mark.parametrize("block_bytes", [13, 100_000])
def test_block_reader_matches_whole_file_validation_and_parsing(
    spark, settings, tmp_path, block_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": str(block_bytes),
            "spark.sql.files.maxPartitionNum": "16",
        }
    )
    rng = Random(5)
    contents = EDGE_CASE_FILES | {
        f"{index}.csv": generate_random_csv(rng) for index in range(120)
    }
    source = LargeCsvFiles(spark, write_files(tmp_path / "zona [1]", contents))
    whole_files_df = table(
        spark,
        "landing_files",
        *({"file_key": name, "content": data} for name, data in contents.items()),
    )

    validation_cols = ("file_key", "accepted", "reason", "rows_in_csv")
    record_cols = ("file_key", "row_index", *"abc")
    assert values(with_file_basename(source.files), *validation_cols) == values(
        landing.validate_csv_files(whole_files_df), *validation_cols
    )
    assert set(values(source.files, "reason")) == {
        None,
        "extension",
        "encoding",
        "parser",
        "read_error",
    }
    parsed = values(with_file_basename(source.parse("abc")), *record_cols)
    assert parsed == values(landing.parse(whole_files_df, "abc"), *record_cols)
    assert sum("\n" in (row[2] or "") for row in parsed) > 50


def test_splits_file_across_tasks_and_parses_field_spanning_blocks(
    spark, settings, like_a_cluster, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2048"})
    long_field = '7,"seven"\r\n' * 1000
    lines = [
        f"{n}," if n != 500 else '500,"' + long_field.replace('"', '""') + '"'
        for n in range(9999)
    ]
    (tmp_path / "big.csv").write_bytes("\n".join(["edad,motivo", *lines]).encode())
    df = LargeCsvFiles(spark, str(tmp_path / "big.csv")).parse()
    assert values(df, "row_index", "edad", "motivo") == [
        (n, str(n), long_field if n == 500 else None) for n in range(9999)
    ]
    assert largest_task_share(df) < 0.4


def test_single_line_record_is_materialized_only_once(spark, tmp_path, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("wardline.sources.large_csv.materialize", materialize_spy)
    source = LargeCsvFiles(
        spark, write_files(tmp_path, {"notes.csv": b'a\nsingular\n"two\nlines"\n'})
    )
    assert values(source.parse("a"), "row_index", "a") == [
        (0, "singular"),
        (1, "two\nlines"),
    ]
    assert repr([df.collect() for df in materialized_dfs]).count("singular") == 1


def test_empty_directory_returns_no_rows(spark, tmp_path):
    source = LargeCsvFiles(spark, str(tmp_path))
    assert source.files.isEmpty() and source.parse().isEmpty()
