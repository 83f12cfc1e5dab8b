"""A streaming source for files arriving under a folder, built on Spark's Python data source API.

Spark's built-in file stream yields no row for an empty file, so an upload that lost its content would go unnoticed.
This source emits every file exactly once. Each poll that finds new files is written to a journal as a numbered
listing, and that number is the stream's offset. A restart therefore replays the same files, and a file moved in
with an old modification time is still detected as new.
"""

import json
import sys
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from wardline.session import pickle_modules_by_value
from wardline.sources.files import Folder
from wardline.sources.tables import SCHEMAS
from wardline.sources.task_files import resolve_file_system

# Approximate maximum bytes per task (unless a single file is larger), and the estimated cost in bytes of opening a file.
BYTES_PER_TASK = 64 * 1024 * 1024
_BYTES_TO_OPEN = 64 * 1024

_ARROW_SCHEMA = pa.schema(
    {
        "file_key": pa.string(),
        "uploaded_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)


class _FileInfo(NamedTuple):
    key: str
    size: int
    modified_micros: int


@dataclass
class _FilePartition(InputPartition):
    files: list[_FileInfo]


class Arrivals(DataSource):
    """The ``arrivals`` data source, with the ``landing_files`` schema. ``watch_folder`` sets its options."""

    @classmethod
    def name(cls) -> str:
        return "arrivals"

    def schema(self) -> str:
        return SCHEMAS["landing_files"]

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ArrivalsStreamReader(self.options)


def watch_folder(spark: SparkSession, root: str, journal_path: str) -> DataFrame:
    """Stream the files under ``root``, including empty ones, as ``file_key``, ``uploaded_at`` and ``content``.

    ``journal_path`` is a shared folder dedicated to this stream, like its checkpoint. Names that start with a dot or an
    underscore are skipped, so producers should write under such a name and then rename. A file that is missing or lacks
    read permission at read time has empty content. Both folders must be on a file system that PyArrow supports.
    """
    source_folder = Folder(spark, root)
    if not source_folder.exists("."):
        raise FileNotFoundError(f"there is no folder {source_folder.uri}")
    spark.dataSource.register(Arrivals)
    reader = spark.readStream.format(Arrivals.name()).option(
        "tasks", spark.sparkContext.defaultParallelism
    )
    return reader.options(
        root=source_folder.uri, journal=Folder(spark, journal_path).uri
    ).load()


class _ArrivalsStreamReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._root = options["root"]
        self._journal = options["journal"]
        self._tasks = int(options["tasks"])
        self._listings, self._seen = 0, set()

    def initialOffset(self) -> dict[str, int]:
        return {"listings": 0}

    def latestOffset(self) -> dict[str, int]:
        journal_fs, journal_path = resolve_file_system(self._journal)
        while journal_fs.get_file_info(f"{journal_path}/{self._listings}.json").is_file:
            self._note(self._listing(self._listings))
        if new_files := sorted(
            file for file in self._present() if file.key not in self._seen
        ):
            journal_fs.create_dir(journal_path)
            with journal_fs.open_output_stream(
                temp_path := f"{journal_path}/.draft-{uuid.uuid4().hex}"
            ) as stream:
                stream.write(json.dumps(new_files).encode())
            journal_fs.move(temp_path, f"{journal_path}/{self._listings}.json")
            self._note(new_files)
        return {"listings": self._listings}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[_FilePartition]:
        files = [
            file
            for offset in range(start["listings"], end["listings"])
            for file in self._listing(offset)
        ]
        target_bytes = min(
            BYTES_PER_TASK,
            sum(file.size + _BYTES_TO_OPEN for file in files) / self._tasks,
        )
        file_partitions = [_FilePartition([])]
        current_bytes = 0
        for file in files:
            if current_bytes >= target_bytes:
                file_partitions.append(_FilePartition([]))
                current_bytes = 0
            file_partitions[-1].files.append(file)
            current_bytes += file.size + _BYTES_TO_OPEN
        return file_partitions

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        source_fs, root = resolve_file_system(self._root)

        def read_content(file: _FileInfo) -> bytes:
            try:
                with source_fs.open_input_file(f"{root}/{file.key}") as stream:
                    return stream.read()
            except (FileNotFoundError, PermissionError):
                return b""

        files = partition.files
        columns = [
            [file.key for file in files],
            [file.modified_micros for file in files],
            list(map(read_content, files)),
        ]
        yield pa.record_batch(columns, schema=_ARROW_SCHEMA)

    def _present(self) -> Iterator[_FileInfo]:
        source_fs, root = resolve_file_system(self._root)
        for entry in source_fs.get_file_info(fs.FileSelector(root, recursive=True)):
            key = entry.path.removeprefix(f"{root}/")
            if entry.is_file and not any(
                name.startswith((".", "_")) for name in key.split("/")
            ):
                yield _FileInfo(key, entry.size, entry.mtime_ns // 1000)

    def _listing(self, offset: int) -> list[_FileInfo]:
        journal_fs, journal_path = resolve_file_system(self._journal)
        with journal_fs.open_input_file(f"{journal_path}/{offset}.json") as stream:
            return [_FileInfo(*fields) for fields in json.loads(stream.read())]

    def _note(self, listing: list[_FileInfo]) -> None:
        self._seen.update(file.key for file in listing)
        self._listings += 1


pickle_modules_by_value(sys.modules[__name__])
