"""List and read files on executors. This module imports nothing else from the library.

Spark's built-in readers list files on one machine, skip empty files and names that start with `_`
or `.`, and fail on names containing a colon. Arrow's file systems have no such restrictions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BYTES_PER_BATCH = 16 << 20
_QUALIFIED_PATH = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, path = _QUALIFIED_PATH.fullmatch(root).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )


def list_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Recursively list the directory of each `batch_name`, producing one row per file."""
    filesystem, base_path = resolve_filesystem(root)
    for name in (name for batch in batches for name in batch["batch_name"].to_pylist()):
        selector = fs.FileSelector(
            f"{base_path}/{name}", allow_not_found=True, recursive=True
        )
        listing = filesystem.get_file_info(selector)
        # Hadoop stores the checksum of a local file NAME in a .NAME.crc sidecar file.
        checksum_paths = {
            "{0}/.{2}.crc".format(*file.path.rpartition("/")) for file in listing
        }
        if files := [
            file for file in listing if file.is_file and file.path not in checksum_paths
        ]:
            yield pa.record_batch(
                {
                    "file_path": [file.path[len(base_path) + 1 :] for file in files],
                    "batch_name": [name] * len(files),
                    "micros": [file.mtime_ns // 1000 for file in files],
                    "bytes": [file.size for file in files],
                }
            )


def read_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Add a `content` column with each file's bytes, or an error message if the read fails."""
    filesystem, base_path = resolve_filesystem(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["file_path"].to_pylist(), 1):
            try:
                with filesystem.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    contents.append(file.read())
            except OSError as error:
                contents.append(f"The file could not be read: {error}".encode())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                chunk = batch.slice(files_read - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
