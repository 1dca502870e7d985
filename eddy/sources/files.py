"""Open files by path or URI from Python code on the driver and on executors."""

from __future__ import annotations

import os

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path on it.

    ``hdfs://``, ``s3://`` and ``gs://`` URIs reach shared storage; a plain path
    or ``file:`` URI names a local or mounted folder.
    """
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), os.path.abspath(path)
