"""PDF sink: each task renders its rows as A4 documents and writes them to the shared file system."""

import hashlib
import sys
import textwrap
import time
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.session import pickle_modules_by_value
from wardline.sources.files import Folder
from wardline.sources.task_files import resolve_file_system

WRITE_ATTEMPTS = 3
_RETRY_SECONDS = 0.1
_METADATA_TYPES = {"pages": pa.int64(), "size_bytes": pa.int64(), "sha256": pa.string()}

# The first character of a line is its style code, which maps to a font, font size and line height in points.
TITLE, HEADING, TEXT, NOTE = "T", "H", "P", "N"
_STYLES = {
    TITLE: ("B", 16, 26),
    HEADING: ("B", 11, 26),
    TEXT: ("R", 10, 14),
    NOTE: ("R", 8, 12),
}
_PAGE_WIDTH, _PAGE_HEIGHT, _MARGIN = 595, 842, 50
_ESCAPES = str.maketrans({"\\": "\\\\", "(": "\\(", ")": "\\)", "\r": " ", "\n": " "})


def write_pdfs(documents: DataFrame, folder: str, tolerant: bool = False) -> DataFrame:
    """Write each row's ``lines`` as a PDF to ``<folder>/<file>`` when the result is evaluated.

    Returns the rows with ``pages``, ``size_bytes`` and ``sha256`` in place of ``lines``. Task retries are
    idempotent. A file that cannot be written in ``WRITE_ATTEMPTS`` attempts fails the job, unless ``tolerant``
    is set, in which case its metadata is null and the other files are unaffected.
    """
    uri = Folder(documents.sparkSession, folder).uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(uri)
        make_folder = cache(file_system.create_dir)

        def write_file(name: str, lines: Sequence[str]) -> dict[str, int | str]:
            path = f"{root}/{name}"
            contents = _render_pages(lines)
            document = _assemble_pdf(contents)
            for attempt in range(1, WRITE_ATTEMPTS + 1):
                try:
                    make_folder(path.rpartition("/")[0])
                    with file_system.open_output_stream(path) as stream:
                        stream.write(document)
                    return dict(
                        zip(
                            _METADATA_TYPES,
                            (
                                len(contents),
                                len(document),
                                hashlib.sha256(document).hexdigest(),
                            ),
                        )
                    )
                except OSError:
                    if attempt < WRITE_ATTEMPTS:
                        time.sleep(_RETRY_SECONDS * attempt)
                    elif not tolerant:
                        raise
            return {}

        for batch in batches:
            metadata = list(
                map(write_file, batch["file"].to_pylist(), batch["lines"].to_pylist())
            )
            output = batch.drop_columns("lines")
            for name, data_type in _METADATA_TYPES.items():
                output = output.append_column(
                    name, pa.array([entry.get(name) for entry in metadata], data_type)
                )
            yield output

    schema = (
        documents.drop("lines")
        .schema.add("pages", "long")
        .add("size_bytes", "long")
        .add("sha256", "string")
    )
    return documents.mapInArrow(write_partition, schema)


def _render_pages(lines: Sequence[str]) -> list[bytes]:
    """Render lines into one PDF content stream per page, with line wrapping and page breaks."""
    pages: list[list[str]] = []
    y = 0
    for line in lines:
        (font, size, leading), text = _STYLES[line[0]], line[1:]
        width = int((_PAGE_WIDTH - 2 * _MARGIN) / (0.52 * size))
        for part in [text] if len(text) <= width else textwrap.wrap(text, width):
            y -= leading
            if y < _MARGIN:
                pages.append([])
                y = _PAGE_HEIGHT - _MARGIN - leading
            pages[-1].append(
                f"BT /{font} {size} Tf {_MARGIN} {y} Td ({part.translate(_ESCAPES)}) Tj ET"
            )
    return ["\n".join(page).encode("cp1252", "replace") for page in pages]


def _assemble_pdf(contents: Sequence[bytes]) -> bytes:
    """Build a PDF with one page per content stream. Objects 1 to 4 are fixed, followed by two per page."""
    font = b"<</Type/Font/Subtype/Type1/BaseFont/%b/Encoding/WinAnsiEncoding>>"
    kids = b" ".join(b"%d 0 R" % (5 + 2 * page) for page in range(len(contents)))
    objects = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[%b]/Count %d/MediaBox[0 0 %d %d]/Resources<</Font<</R 3 0 R/B 4 0 R>>>>>>"
        % (kids, len(contents), _PAGE_WIDTH, _PAGE_HEIGHT),
        font % b"Helvetica",
        font % b"Helvetica-Bold",
    ]
    for content in contents:
        objects.append(
            b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (len(objects) + 2)
        )
        objects.append(
            b"<</Length %d>>\nstream\n%b\nendstream" % (len(content), content)
        )

    document = bytearray(b"%PDF-1.4\n")
    xref = [b"0000000000 65535 f \n"]
    for number, body in enumerate(objects, start=1):
        xref.append(b"%010d 00000 n \n" % len(document))
        document += b"%d 0 obj\n%b\nendobj\n" % (number, body)
    trailer = b"trailer\n<</Size %d/Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % (
        len(xref),
        len(document),
    )
    return bytes(document) + b"xref\n0 %d\n" % len(xref) + b"".join(xref) + trailer


pickle_modules_by_value(sys.modules[__name__])
