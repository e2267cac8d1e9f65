"""A streaming source for text files that grow in place, which Spark's file source reads only once.

The stream offset maps each file to its size, so a micro-batch holds the bytes appended since the
previous one and no byte is read twice. Tasks split their byte ranges on line feeds. A fragment at
either end of a range may be part of a longer line, and must be reassembled downstream.

With log rotation, a path no longer identifies a file. Each *generation* of a log is then identified
by a digest of its first line, which is stable across renames and copies.
"""

import hashlib
import posixpath
import re
from collections.abc import Iterator
from contextlib import suppress
from fnmatch import fnmatchcase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tapeworks.tasks.capture_files import open_root

_FRAGMENT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "byte_offset": pa.int64(),
        "content": pa.binary(),
        "ends_line": pa.bool_(),
        "is_whole": pa.bool_(),
    }
)
# A task opens at most this many files, however little they have grown.
_FILES_PER_TASK = 32
# Maximum number of bytes of a file's first line that are hashed to identify its generation.
_HEAD_BYTES = 4096

Sizes = dict[str, int]


class GrowingFiles(DataSource):
    """Tails files under ``root_uri`` that match ``pattern``, in partitions of up to ``task_bytes``.

    Hidden files and directories are skipped. A file that has shrunk is treated as replaced and
    reread from the start. With ``rotated_suffix``, files are tracked by generation instead of path.
    """

    def schema(self) -> StructType:
        return from_arrow_schema(_FRAGMENT_SCHEMA)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        options = self.options
        reader_args = (
            options["root_uri"],
            options["pattern"],
            int(options["task_bytes"]),
        )
        suffix = options.get("rotated_suffix")
        return (
            _RotatingTailReader(*reader_args, suffix)
            if suffix
            else _TailReader(*reader_args)
        )


class _TailReader(DataSourceStreamReader):
    def __init__(self, root_uri: str, pattern: str, task_bytes: int) -> None:
        self._root_uri = root_uri
        self._pattern = pattern
        self._task_bytes = task_bytes

    def initialOffset(self) -> Sizes:
        return {}

    def latestOffset(self) -> Sizes:
        listing = self._list(*open_root(self._root_uri))
        return dict(sorted((log_path, entry.size) for log_path, entry in listing))

    def partitions(self, start: Sizes, end: Sizes) -> list[InputPartition]:
        task_ranges, remaining_bytes = [[]], self._task_bytes
        for path, size in end.items():
            for offset in range(
                self._resume_at(start.get(path, 0), size), size, self._task_bytes
            ):
                length = min(size - offset, self._task_bytes)
                if length > remaining_bytes or len(task_ranges[-1]) == _FILES_PER_TASK:
                    task_ranges, remaining_bytes = [*task_ranges, []], self._task_bytes
                task_ranges[-1].append((path, offset, length))
                remaining_bytes -= length
        return [InputPartition(byte_ranges) for byte_ranges in task_ranges]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = open_root(self._root_uri)
        for path, offset, length in partition.value:
            yield _split_line_fragments(
                path, offset, self._read_at(fs, f"{root}/{path}", offset, length)
            )

    def _list(self, fs: FileSystem, root: str) -> Iterator[tuple[str, FileInfo]]:
        """Yield the root-relative log path and file info of each file to tail."""
        for entry in fs.get_file_info(
            FileSelector(root, allow_not_found=True, recursive=True)
        ):
            log_path = self._log_of(entry.path).removeprefix(root).lstrip("/")
            parts = log_path.split("/")
            is_hidden = any(part.startswith((".", "_")) for part in parts)
            if (
                entry.is_file
                and not is_hidden
                and fnmatchcase(parts[-1], self._pattern)
            ):
                yield log_path, entry

    def _log_of(self, path: str) -> str:
        return path

    def _resume_at(self, bytes_read: int, size: int) -> int:
        return bytes_read if bytes_read <= size else 0

    def _read_at(self, fs: FileSystem, path: str, offset: int, length: int) -> bytes:
        with fs.open_input_file(path) as file:
            return file.read_at(length, offset)


class _RotatingTailReader(_TailReader):
    """Tails each log generation, keyed as ``<log>@<digest>``, across rotations."""

    def __init__(
        self, root_uri: str, pattern: str, task_bytes: int, rotated_suffix: str
    ) -> None:
        super().__init__(root_uri, pattern, task_bytes)
        self._suffix = re.compile(rf"(?:{rotated_suffix})\Z")
        self._identified: dict[tuple, tuple[str | None, int]] = {}

    def latestOffset(self) -> Sizes:
        """List until two consecutive listings agree, since one can miss a file during a rename."""
        previous = self._generations()
        current = self._generations()
        while previous.keys() != current.keys():
            previous, current = current, self._generations()
        return dict(sorted(current.items()))

    def _generations(self) -> Sizes:
        """Return the size of each generation's largest copy. Only changed files are opened."""
        fs, root = open_root(self._root_uri)
        sizes, cached, self._identified = {}, self._identified, {}
        for log_path, entry in self._list(fs, root):
            cache_key = entry.path, entry.size, entry.mtime_ns
            self._identified[cache_key] = cached.get(cache_key) or _fingerprint_file(
                fs, entry.path
            )
            digest, size = self._identified[cache_key]
            if digest:
                generation_key = f"{log_path}@{digest}"
                sizes[generation_key] = max(size, sizes.get(generation_key, 0))
        return sizes

    def _log_of(self, path: str) -> str:
        return self._suffix.sub("", path)

    def _resume_at(self, bytes_read: int, size: int) -> int:
        """Keep the previous offset: a copy may lack trailing lines, but is never a new file."""
        return bytes_read

    def _read_at(self, fs: FileSystem, path: str, offset: int, length: int) -> bytes:
        log_path, _, digest = path.rpartition("@")
        for candidate in self._names_of(fs, log_path):
            with suppress(FileNotFoundError), fs.open_input_file(candidate) as file:
                if _first_line_digest(file) == digest:
                    return file.read_at(length, offset) if offset < file.size() else b""
        raise FileNotFoundError(
            f"{path} was removed or compressed before it was read to its end"
        )

    def _names_of(self, fs: FileSystem, log_path: str) -> Iterator[str]:
        """Yield the active log path, then lazily list its directory for all of the log's files."""
        yield log_path
        entries = fs.get_file_info(FileSelector(posixpath.dirname(log_path)))
        yield from (
            entry.path
            for entry in entries
            if entry.is_file and self._log_of(entry.path) == log_path
        )


def _fingerprint_file(fs: FileSystem, path: str) -> tuple[str | None, int]:
    """Read the digest and size from one handle, so they stay consistent during a rotation."""
    with suppress(FileNotFoundError), fs.open_input_file(path) as file:
        return _first_line_digest(file), file.size()
    return None, 0


def _first_line_digest(file: pa.NativeFile) -> str | None:
    """Hash the first line. Return None while it is incomplete, as there is nothing to emit yet."""
    line, newline, _ = file.read_at(_HEAD_BYTES, 0).partition(b"\n")
    if newline or len(line) == _HEAD_BYTES:
        return hashlib.sha256(line).hexdigest()[:16]
    return None


def _split_line_fragments(path: str, offset: int, content: bytes) -> pa.RecordBatch:
    fragments = pc.split_pattern(pa.array([content]), b"\n").flatten()
    strides = pc.binary_length(fragments).to_numpy() + 1
    indices = np.arange(len(fragments))
    offsets = offset + np.cumsum(strides, dtype=np.int64) - strides
    ends_line = indices < indices[-1]
    columns = [
        pa.repeat(path, len(fragments)),
        offsets,
        fragments,
        ends_line,
        ends_line & (indices > 0),
    ]
    return pa.record_batch(columns, _FRAGMENT_SCHEMA).filter(ends_line | (strides > 1))
