"""Files in shared folders, opened from tasks and the driver alike."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyarrow import fs


@lru_cache(maxsize=256)
def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def open_to_read(path: str) -> pa.NativeFile:
    store, place = _locate(path)
    return store.open_input_file(place)


def open_to_write(path: str) -> pa.NativeFile:
    store, place = _locate(path)
    return store.open_output_stream(place, compression=None)


def create_folder(path: str) -> None:
    store, place = _locate(path)
    store.create_dir(place, recursive=True)


def remove_folder(path: str) -> None:
    """Delete a folder; call it only for one that the caller made in this run."""
    store, place = _locate(path)
    store.delete_dir(place)
