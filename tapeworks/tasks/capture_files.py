"""The capture file format: a message count, then each message's byte length and UTF-8 bytes.

Counts and lengths are unsigned 8-byte little-endian integers.
"""

import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType

_LENGTH_FORMAT = "<Q"
_LENGTH_BYTES = struct.calcsize(_LENGTH_FORMAT)

# Matches any path inside a folder created by ``write_segment``.
SEGMENT_FOLDER_PATTERN = r"/feed_type=[^/]+/\d{12,}-[0-9a-f]{12}/"

DECODED_TYPE = pa.struct({"messages": pa.list_(pa.string()), "damage": pa.string()})
LISTING_SCHEMA = pa.schema(
    {"relative_path": pa.string(), "is_folder": pa.bool_(), "n_bytes": pa.int64()}
)
FILE_CONTENT_SCHEMA = pa.schema(
    {"relative_path": pa.string(), "file_bytes": pa.binary()}
)
MANIFEST_SCHEMA = pa.schema(
    {
        "provider": pa.string(),
        "symbol": pa.string(),
        "feed_type": pa.string(),
        "segment_no": pa.int64(),
        "n_messages": pa.int64(),
        "first_seq": pa.int64(),
        "last_seq": pa.int64(),
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "relative_path": pa.string(),
    }
)


def encode(messages: Sequence[bytes]) -> bytes:
    """Serialize messages to the capture file format."""
    body = b"".join(
        struct.pack(_LENGTH_FORMAT, len(message)) + message for message in messages
    )
    return struct.pack(_LENGTH_FORMAT, len(messages)) + body


def decode(content: bytes) -> tuple[list[str] | None, str | None]:
    """Decode a file into messages or an error: ``truncated``, ``bad_utf8`` or ``trailing_bytes``."""
    messages, end = [], _LENGTH_BYTES
    try:
        for _ in range(struct.unpack_from(_LENGTH_FORMAT, content)[0]):
            start = end + _LENGTH_BYTES
            end = start + struct.unpack_from(_LENGTH_FORMAT, content, end)[0]
            if end > len(content):
                return None, "truncated"
            messages.append(content[start:end].decode())
    except struct.error:
        return None, "truncated"
    except UnicodeDecodeError:
        return None, "bad_utf8"
    return (messages, None) if end == len(content) else (None, "trailing_bytes")


def decode_all(contents: pa.Array) -> pa.Array:
    """Apply ``decode`` to an Arrow array of file contents."""
    return pa.array(map(decode, contents.to_pylist()), DECODED_TYPE)


def write_segment(segment: pa.Table, root_uri: str) -> pa.Table:
    """Write a segment as a capture file under the root and return its manifest row.

    The folder path includes the feed, segment number and content hash. This prevents collisions
    between identical file names and makes task retries and reruns idempotent.
    """
    segment = segment.sort_by("seq")
    (last_row,) = segment.drop_columns("raw").slice(len(segment) - 1).to_pylist()
    content = encode(segment["raw"].to_pylist())
    digest = hashlib.sha256(content).hexdigest()
    file_name = f"{last_row['feed_type']}_{last_row['symbol'].replace('/', '')}_{last_row['recv_ms']}.bin"
    partition_dirs = [
        f"{key}={quote(last_row[key], safe='')}"
        for key in ("provider", "symbol", "feed_type")
    ]
    folder = "/".join([*partition_dirs, f"{last_row['segment_no']:012d}-{digest[:12]}"])
    _create_if_absent(root_uri, folder, file_name, content)
    manifest_row = {
        **last_row,
        "n_messages": len(segment),
        "first_seq": segment["seq"][0].as_py(),
        "last_seq": last_row["seq"],
        "file_name": file_name,
        "n_bytes": len(content),
        "sha256": digest,
        "relative_path": f"{folder}/{file_name}",
    }
    return pa.Table.from_pylist([manifest_row], MANIFEST_SCHEMA)


def list_folders(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """List each ``relative_path`` under the root non-recursively, including empty and hidden files."""
    fs, root = open_root(root_uri)
    for batch in batches:
        for folder in batch["relative_path"].to_pylist():
            entries = fs.get_file_info(
                FileSelector(f"{root}/{folder}", allow_not_found=True)
            )
            paths = [posixpath.join(folder, entry.base_name) for entry in entries]
            is_folder = [not entry.is_file for entry in entries]
            sizes = [entry.size for entry in entries]
            yield pa.record_batch([paths, is_folder, sizes], LISTING_SCHEMA)


def read_files(
    batches: Iterable[pa.RecordBatch], root_uri: str
) -> Iterator[pa.RecordBatch]:
    """Yield each ``relative_path`` under the root and its first ``n_bytes``, one file at a time."""
    fs, root = open_root(root_uri)
    for batch in batches:
        for path, size in zip(
            batch["relative_path"].to_pylist(), batch["n_bytes"].to_pylist()
        ):
            with fs.open_input_file(f"{root}/{path}") as file:
                yield pa.record_batch([[path], [file.read(size)]], FILE_CONTENT_SCHEMA)


def open_root(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to its file system and path."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


def _create_if_absent(
    root_uri: str, folder: str, file_name: str, content: bytes
) -> None:
    """Create the file unless it exists, by writing a hidden temporary file and renaming it."""
    fs, root = open_root(root_uri)
    path = f"{root}/{folder}/{file_name}"
    temp_path = f"{root}/{folder}/.{uuid.uuid4().hex}"
    if fs.get_file_info(path).type == FileType.File:
        return
    fs.create_dir(f"{root}/{folder}")
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, path)
