"""Binary files in a shared folder, written and read by byte range from inside tasks."""

from __future__ import annotations

import functools
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

from swimmable.sources.folders import Folder

# Ranges this close together are fetched by one request, since each costs a round trip.
MAX_GAP_BYTES = 1 << 14


class Extent(NamedTuple):
    """Some bytes of one file in a folder."""

    file: str
    offset: int
    length: int


def create_output_folder(folder: Folder) -> str:
    """Create a folder for new files and return its URI, or raise if it already holds some."""
    if folder.sizes():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder.uri


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when it is whole, so a lost task does no harm."""
    files, folder = _locate(folder_uri)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    with files.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(draft, f"{folder}/{name}")


def read_file(folder_uri: str, name: str) -> bytes:
    files, folder = _locate(folder_uri)
    with files.open_input_file(f"{folder}/{name}") as source:
        return source.read()


def read_extents(folder_uri: str, extents: Iterable[Extent]) -> dict[Extent, bytes]:
    """The bytes of each extent, without reading the rest of the files."""
    files, folder = _locate(folder_uri)
    found = {}
    for name, within in itertools.groupby(
        sorted(set(extents)), key=lambda extent: extent.file
    ):
        with files.open_input_file(f"{folder}/{name}") as source:
            for run in _group_nearby_extents(within):
                start = run[0].offset
                data = source.read_at(
                    max(e.offset + e.length for e in run) - start, start
                )
                found |= {
                    e: data[e.offset - start : e.offset - start + e.length] for e in run
                }
    return found


def _group_nearby_extents(ascending: Iterator[Extent]) -> Iterator[list[Extent]]:
    run = [next(ascending)]
    for extent in ascending:
        if extent.offset > run[-1].offset + run[-1].length + MAX_GAP_BYTES:
            yield run
            run = []
        run.append(extent)
    yield run


@functools.lru_cache(maxsize=16)
def _locate(uri: str) -> tuple[FileSystem, str]:
    # Hadoop's name for the S3 scheme is not Arrow's.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
