"""Read folder trees as DataFrames and manage small control files, on any file system that Spark supports."""

import json
import os
import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path.rstrip("/"))


def unescaped_path(uri_col: str) -> Column:
    """Decode a column of Spark's URL-encoded input file URIs to the path format that ``list_tree`` returns."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_col, F.lit("+"), F.lit("%2B"))),
        "^file:///",
        "file:/",
    )


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the full ``path``, ``modified_at`` and ``size_bytes`` of files at or under ``root`` without reading them."""
    files_df = spark.read.load(
        escape_glob(root), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup="true"
    )
    return (
        _with_empty_files(files_df)
        .drop("content")
        .toDF("path", "modified_at", "size_bytes")
    )


def read_tree(
    spark: SparkSession, root: str, pattern: str = "*", streaming: bool = False
) -> DataFrame:
    """Read each matching file under ``root`` as a row of ``path`` (relative), ``modified_at`` and ``content``.

    Names that start with a dot or an underscore are skipped. Streaming also skips empty files; see ``arrivals``.
    """
    reader = (
        (spark.readStream if streaming else spark.read)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.options(recursiveFileLookup="true", pathGlobFilter=pattern).load(
        escape_glob(root)
    )
    if not streaming:
        files_df = _with_empty_files(files_df)
    relative_path = F.substr("path", F.lit(len(Folder(spark, root).uri) + 2))
    return files_df.select(
        relative_path.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def _with_empty_files(files_df: DataFrame) -> DataFrame:
    """Add rows for empty files, which Spark lists but does not read, so that empty uploads are detected."""
    spark = files_df.sparkSession
    input_files = files_df._jdf.inputFiles()
    if len(input_files) == files_df.count():
        return files_df
    # Convert Spark's existing file listing to a DataFrame without copying it out of the JVM.
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        input_files
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, string_encoder).toDF(), spark
    ).toDF("uri")
    paths_df = uris_df.select(unescaped_path("uri").alias("path"))
    empty_files_df = paths_df.join(files_df, "path", "left_anti").selectExpr(
        "path", "current_timestamp()", "0L", "X''"
    )
    return files_df.union(materialize(empty_files_df))


class Folder:
    """Reads and writes small text files under a folder, such as manifests, model metadata and version pointers."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file or folder, given its name or full path."""
        if not self.exists(name):
            raise FileNotFoundError(f"{self.uri} has no {name}")
        return self._system.getContentSummary(self._path(name)).getLength()

    def subfolders(self, pattern: str) -> list[str]:
        """Return the full paths of the folders that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._matches(pattern)
            if status.isDirectory()
        )

    def modified(self, pattern: str) -> dict[str, float]:
        """Map the name of each file that matches a glob pattern to its modification time in Unix seconds."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._matches(pattern)
        }

    def touch(self, name: str, seconds_ago: float = 0) -> None:
        """Set a file's modification time."""
        self._system.setTimes(
            self._path(name), int(1000 * (time.time() - seconds_ago)), -1
        )

    @contextmanager
    def marker(self, name: str) -> Iterator[None]:
        """Create an empty marker file for the duration of a block. Raises ``FileExistsError`` if it already exists."""
        self.write_text(name, "")
        try:
            yield
        finally:
            self._system.delete(self._path(name), False)

    def read_text(self, name: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        return json.loads(self.read_text(name))

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write a file atomically by renaming a hidden temporary file, so readers never see partial content.

        Raises ``FileExistsError`` if the file already exists, unless ``replace`` is set.
        """
        target_path = self._path(name)
        temp_path = self._new_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._claim(temp_path, target_path):
            return
        if not replace:
            raise (FileExistsError if self._system.exists(target_path) else OSError)(
                f"cannot create {target_path}"
            )
        rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._system.getConf()
        ).rename(temp_path, target_path, rename_options)

    def write_json(self, name: str, content: Any, replace: bool = False) -> None:
        """Write a JSON file atomically; see ``write_text``."""
        self.write_text(
            name, json.dumps(content, indent=2, ensure_ascii=False) + "\n", replace
        )

    def _claim(self, temp_path: Any, target_path: Any) -> bool:
        """Move the temporary file to the target unless the target exists, and return whether it succeeded.

        Local file systems use a hard link, because a rename would overwrite a concurrent writer's file.
        """
        if not self.uri.startswith("file:"):
            return not self._system.exists(target_path) and self._system.rename(
                temp_path, target_path
            )
        try:
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
        except FileExistsError:
            return False
        self._system.delete(temp_path, False)
        return True

    def _matches(self, pattern: str) -> Any:
        return (
            self._system.globStatus(
                self._new_path(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )

    def _path(self, name: str) -> Any:
        return self._new_path(
            name if name.startswith(f"{self.uri}/") else f"{self.uri}/{name}"
        )
