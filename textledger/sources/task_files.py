"""Single files written by Spark tasks.

Tasks open them through ``pyarrow.fs``, which reaches local, HDFS and object
stores. A file is written under a hidden name that no other attempt uses
and then renamed, so a lost executor or a second attempt never leaves a partial
file under the final name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyarrow import fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a Hadoop-style path, and the path within it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def write_file(path: str, parts: Iterable[bytes]) -> int:
    """Write ``parts`` as one file and return its size; the file appears only when it is whole."""
    store, target = filesystem(path)
    folder, _, name = target.rpartition("/")
    store.create_dir(folder, recursive=True)
    hidden = f"{folder}/.{name}.{uuid.uuid4().hex}"
    size = 0
    with store.open_output_stream(hidden) as out:
        for part in parts:
            out.write(part)
            size += len(part)
    try:
        store.move(hidden, target)
    except OSError:
        # Another attempt of the same task got there first, with the same rows.
        if store.get_file_info(target).type != pafs.FileType.File:
            raise
        store.delete_file(hidden)
    return size
