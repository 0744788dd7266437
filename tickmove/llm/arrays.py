"""Numpy arrays as plain files in a shared folder, written by tasks and mapped into memory by workers."""

from __future__ import annotations

import mmap
import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def save(folder: str, values: np.ndarray) -> str:
    """Write an array under a new name and return its path. A repeated task writes another file, so none is ever half-read."""
    store, path = fs.FileSystem.from_uri(folder)
    name = uuid.uuid4().hex
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data)
    return f"{folder}/{name}"


def _mapped(file, dtype: str) -> np.ndarray:
    """The array in an open file. The map outlives the file, which can be closed, so arrays don't use up a worker's open files."""
    return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), dtype)


@lru_cache(maxsize=None)
def load(path: str, dtype: str) -> np.ndarray:
    """The array in a file, mapped rather than read. A file in a remote store is first copied to the worker's own disk."""
    store, name = fs.FileSystem.from_uri(path)
    if not store.get_file_info(name).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        with open(name, "rb") as file:
            return _mapped(file, dtype)
    with tempfile.TemporaryFile() as copy:
        with store.open_input_stream(name) as source:
            while block := source.read(1 << 24):
                copy.write(block)
        copy.flush()
        return _mapped(copy, dtype)
