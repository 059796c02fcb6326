"""Files that tasks read and write themselves, in folders that all executors can reach."""

from __future__ import annotations

import re

import pyarrow.fs


def file_system(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of an address (file, hdfs, s3, gs, ...) and the path in it."""
    if address.startswith("file:") or "://" not in address:
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", address)
    return pyarrow.fs.FileSystem.from_uri(address)
