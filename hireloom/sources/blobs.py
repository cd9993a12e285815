"""Read and write individual files by name from tasks, which Spark's writers don't support.

Tasks access storage through Arrow, which supports local mounts, HDFS, S3, GCS and Azure. Paths
are absolute URIs as returned by `files.qualify_path`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_URI = re.compile(r"(\w+):(?://([^/]*))?(/.*)", re.DOTALL)


def write(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, overwriting any existing file.

    This makes the write idempotent across task retries.
    """
    filesystem, target_path = _resolve_path(path)
    parent_dir = target_path.rsplit("/", 1)[0]
    temp_path = f"{parent_dir}/.unfinished-{uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, target_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, source_path = _resolve_path(path)
    return filesystem.open_input_file(source_path)


def size(path: str) -> int | None:
    """Return the file size in bytes, or None if there is no file at the path."""
    filesystem, source_path = _resolve_path(path)
    file_info = filesystem.get_file_info(source_path)
    return file_info.size if file_info.is_file else None


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it.

    Only the scheme and authority are parsed as a URI, because Hadoop leaves the path unescaped.
    """
    if not (uri_match := _URI.fullmatch(path)):
        raise ValueError(f"{path} isn't an absolute URI")
    scheme, authority, uri_path = uri_match.groups("")
    filesystem, root = _get_file_system(_ARROW_SCHEMES.get(scheme, scheme), authority)
    return filesystem, root.rstrip("/") + uri_path


@cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
