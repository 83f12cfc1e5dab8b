import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import write_data_dir, get_physical_plan
from tests.support import records, run_sql, values
from wardline.llm import warc
from wardline.llm.queries import archived_pages, get_reference_sql
from wardline.llm.warc_format import RecordChunk, WarcWriter, read_chunks

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 3, 1, tzinfo=UTC)
RESOURCE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nTitle: one\r\n two\r\nContent-Length: 5\r\n\r\n"
    b"hello\r\n\r\n"
)


def test_archive_round_trip_preserves_pages(spark, data_dir, tmp_path):
    # One synthetic payload mimics the start of a WARC record.
    edge_case_payloads = [
        None,
        "",
        "é" * 50,
        "é" * 49 + "x",
        "\r\n\r\nWARC/1.1\r\n" * 20,
        "😀" * 400_000,
        "x" * warc.CHUNK_BYTES,
    ]
    urls = [
        None,
        "",
        "http://example.org/a\r\nWARC-Type: revisit",
        "http://example.org/ü",
    ]
    sample_pages = pq.read_table(f"{data_dir}/pages.parquet")
    extra_pages = [
        {"page_id": -n, "url": urls[n % 4], "html": html}
        for n, html in enumerate(edge_case_payloads * 3, start=1)
    ]
    input_dir = write_data_dir(
        tmp_path,
        pages=pa.concat_tables(
            [sample_pages, pa.Table.from_pylist(extra_pages, sample_pages.schema)]
        ),
    )
    expected = run_sql(input_dir, get_reference_sql("archived_pages"))
    assert (
        records(
            archived_pages(spark, input_dir, str(tmp_path / "a b%20[c]")), "page_id"
        )
        == expected
    )
    assert sum(row["record_type"] == "revisit" for row in expected) >= 8


def test_writes_standard_warc_and_ignores_partial_files_from_failed_tasks(
    spark, tmp_path
):
    html = "<p>" + "x" * 200
    pages_df = spark.createDataFrame(
        [(1, "http://example.org/", html), (2, "http://example.org/copy", html)],
        PAGE_SCHEMA,
    )
    warc.write_archives(
        warc.pages_to_chunks(pages_df, CAPTURED_AT, chunk_bytes=16),
        str(tmp_path),
        file_bytes=1,
    )
    contents = (gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.gz"))
    response, revisit = sorted(contents, key=lambda content: b"Refers" in content)
    header, block = response.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert header.startswith(b"WARC/1.1\r\n") and block.endswith(
        f"\r\n\r\n{html}\r\n\r\n".encode()
    )
    assert (fields["WARC-Date"], int(fields["Content-Length"])) == (
        "2026-03-01T00:00:00Z",
        len(block) - 4,
    )
    assert (
        f"WARC-Refers-To: {fields['WARC-Record-ID']}".encode() in revisit
        and b"<p>" not in revisit
    )

    (tmp_path / "lost.warc.gz").write_bytes(gzip.compress(response)[:40])
    chunks_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=100
    )
    prefix_digests = [
        hashlib.sha256(html[:end].encode()).hexdigest() for end in (100, 200, 203)
    ]
    assert values(
        chunks_df.where("payload_bytes > 0"), "chunk_number", "running_sha256"
    ) == list(enumerate(prefix_digests))


def test_reads_and_copies_third_party_archives(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(RESOURCE_RECORD)
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        gzip.compress(RESOURCE_RECORD.replace(b"urn:x", b"urn:y"))
    )
    warc.write_archives(
        warc.read_archives(warc.list_archives(spark, str(tmp_path / "in")), 2),
        str(tmp_path / "out"),
    )
    copied_df = warc.read_archives(warc.list_archives(spark, str(tmp_path / "out")))
    expected = [(f"<urn:{name}>", "one two", b"hello") for name in "xy"]
    assert values(copied_df, "record_id", "headers.Title", "data") == expected
    assert "Broadcast" not in get_physical_plan(copied_df.join(copied_df, "record_id"))


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark, tmp_path):
    duplicate_html, unique_html = "a" * 100, "b" * 100
    rows = [
        *((page_id, None, duplicate_html) for page_id in (None, 1, 1, 2, 2)),
        (2, None, unique_html),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).withColumns(
        {name: F.lit("mine") for name in ("digest", "payload")}
    )
    result_df = archived_pages(
        spark, write_data_dir(tmp_path, pages=pages_df.toArrow())
    )
    responses = [(page_id, "response", None) for page_id in (None, 1, 1, 2)]
    assert values(result_df, "page_id", "record_type", "refers_to") == [
        *responses,
        *[(2, "revisit", 1)] * 2,
    ]
    assert (
        archived_pages(
            spark, write_data_dir(tmp_path, pages=pages_df.limit(0).toArrow())
        ).collect()
        == []
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    block, chunk_count = bytes(2**16), 1024
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as stream:
        writer = WarcWriter(stream, level=1)
        for chunk_number in range(chunk_count):
            writer.write(
                RecordChunk(
                    "<urn:x>",
                    chunk_number,
                    chunk_number == chunk_count - 1,
                    chunk_count * len(block),
                    [],
                    b"",
                    block,
                )
            )
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        digests = [chunk.running_sha256 for chunk in read_chunks(stream, len(block))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2**21
    assert digests[-1] == hashlib.sha256(block * chunk_count).hexdigest()


# These records are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (RESOURCE_RECORD[:-6], "cut off"),
        (b"<html>" + RESOURCE_RECORD, "starts with"),
        (RESOURCE_RECORD.replace(b"Length: 5", b"Length: five"), "length"),
        (
            RESOURCE_RECORD.replace(
                b"Title", b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\nTitle"
            ),
            "digest",
        ),
    ],
)
def test_rejects_corrupt_records(content, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(read_chunks(io.BytesIO(content), 100))


def test_quarantines_corrupt_files_and_reads_valid_files(spark, tmp_path):
    # The first three files are deliberately corrupted for the test.
    files = {
        "a.warc": RESOURCE_RECORD + RESOURCE_RECORD[:-6],
        "b.warc.gz": RESOURCE_RECORD,
        "c.warc": RESOURCE_RECORD + b"<html>",
        "d.warc": RESOURCE_RECORD * 3,
    }
    for name, content in (
        files | {"e.warc.gz": gzip.compress(RESOURCE_RECORD)}
    ).items():
        (tmp_path / name).write_bytes(content)
    validation_df = warc.validate_archives(warc.list_archives(spark, str(tmp_path)))
    assert [
        (row["records"], row["damage"]) for row in records(validation_df, "path")
    ] == [
        (1, "<urn:x> is cut off"),
        (0, "Not a gzipped file (b'WA')"),
        (1, "a record starts with b'<html>'"),
        (3, None),
        (1, None),
    ]
    assert (
        values(warc.read_archives(validation_df.where("damage IS NULL")), "data")
        == [b"hello"] * 4
    )


def test_rejects_oversized_http_header_instead_of_reading_it_as_payload():
    block = b"HTTP/1.1 200 OK\r\nX-Padding: " + b"x" * 2**24 + b"\r\n\r\nhello"
    header_template = b"WARC/1.1\r\nWARC-Record-ID: <urn:x>\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    with pytest.raises(ValueError, match="header is longer"):
        list(read_chunks(io.BytesIO(header_template % len(block) + block), 100))


@pytest.mark.parametrize(
    ("number", "complaint"), [(1, "out of order"), (0, "declared length")]
)
def test_writer_rejects_out_of_order_chunks_and_length_mismatch(number, complaint):
    with pytest.raises(ValueError, match=complaint):
        WarcWriter(io.BytesIO(), level=1).write(
            RecordChunk("<urn:x>", number, True, 9, [], b"", b"short")
        )
