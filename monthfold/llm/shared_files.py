"""Files that tasks write and read in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str):
    """A new file's path and an open stream to it.

    The name is unique to the call, so a retried or repeated task never touches
    another attempt's file; an index lists the files that count.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, place = _resolve(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(place, compression=None)


def open_at(path: str):
    """A random-access file."""
    system, place = _resolve(path)
    return system.open_input_file(place)
