"""Shared storage access for Python workers, which cannot use Spark's Hadoop file systems."""

import sys

from pyarrow import fs

from wardline.session import pickle_modules_by_value


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Folder`` URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


pickle_modules_by_value(sys.modules[__name__])
