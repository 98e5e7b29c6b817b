"""Files that tasks write and read directly, on any shared file system that Arrow can reach."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from airtime.sources.folders import UnknownSchemeError

_ARROW_SCHEMES = (
    "abfs://",
    "abfss://",
    "gs://",
    "hdfs://",
    "s3://",
    "s3a://",
    "viewfs://",
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and name for a path in Hadoop's notation.

    A scheme that Arrow doesn't know is refused, and never taken for a folder on the local disk.
    """
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix("file:")
    if not path.startswith(_ARROW_SCHEMES):
        raise UnknownSchemeError(f"Python tasks can't reach {path}")
    return fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:", 1), safe="/:@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, name = resolve_filesystem(path)
    return system.open_input_file(name)


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears only once it is complete.

    A lost task leaves at most a hidden draft, and a repeated one puts the same bytes in place.
    """
    system, name = resolve_filesystem(path)
    draft = f"{posixpath.dirname(name)}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as stream:
        yield stream
    system.move(draft, name)
