"""Executor-side file system operations for listing folders and reading or hashing byte ranges.

Spark's built-in file sources skip empty files and names starting with "_" or ".", and can't return a byte range.
"""

import hashlib
import io
import itertools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs

ENTRY_SCHEMA = pa.schema(
    {
        "source_key": pa.string(),
        "etag": pa.string(),
        "source_size": pa.int64(),
        "source_last_modified": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)

# These errors are retryable because they don't indicate invalid file content.
FILE_OPEN_ERROR = "The file can't be opened"
FILE_CHANGED_ERROR = "The file changed after it was listed"

_ENTRIES_PER_BATCH = 10_000
_BLOCKS_PER_BATCH = 16

RangeReader = Callable[[io.BufferedReader, int, int], bytes]


def expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with a listing of its contents. File entries pass through unchanged."""
    filesystem, base_path = _open_root(root)
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [entry for entry in entries if not entry["is_folder"]], ENTRY_SCHEMA
        )
        for folder in (entry["source_key"] for entry in entries if entry["is_folder"]):
            selector = fs.FileSelector(
                base_path + folder, recursive=recursive, allow_not_found=bool(folder)
            )
            file_types = (
                (fs.FileType.File,)
                if recursive
                else (fs.FileType.File, fs.FileType.Directory)
            )
            listing = (
                _build_listing_entry(base_path, info)
                for info in filesystem.get_file_info(selector)
                if info.type in file_types
            )
            while entry_batch := list(itertools.islice(listing, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(entry_batch, ENTRY_SCHEMA)


def whole_lines(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the complete lines that start within a byte range, even if the last one extends past ``end``."""
    if start > 0:
        file.seek(start - 1)
        file.readline(end - start + 1)
    content = file.read(max(end - file.tell(), 0))
    return (
        content + file.readline()
        if content and not content.endswith(b"\n")
        else content
    )


def md5_digest(file: io.BufferedReader, start: int, end: int) -> bytes:
    file.seek(start)
    return hashlib.md5(file.read(end - start), usedforsecurity=False).digest()


def read_blocks(
    root: str, reader: RangeReader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``reader`` to each byte range and append ``content`` and ``error`` columns."""
    filesystem, base_path = _open_root(root)
    for batch in batches:
        for offset in range(0, batch.num_rows, _BLOCKS_PER_BATCH):
            blocks = batch.slice(offset, _BLOCKS_PER_BATCH)
            results = (
                _read_block(filesystem, base_path, block, reader)
                for block in blocks.to_pylist()
            )
            contents, errors = zip(*results, strict=True)
            with_content = blocks.append_column(
                "content", pa.array(contents, pa.binary())
            )
            yield with_content.append_column("error", pa.array(errors, pa.string()))


def _open_root(root: str) -> tuple[fs.FileSystem, str]:
    if "://" in root:
        filesystem, base_path = fs.FileSystem.from_uri(
            root.replace("s3a://", "s3://", 1)
        )
    else:
        filesystem = fs.LocalFileSystem()
        base_path = os.path.abspath(root.removeprefix("file:"))
    return filesystem, base_path.rstrip("/") + "/"


def _build_listing_entry(base_path: str, info: fs.FileInfo) -> dict:
    """Build a listing entry. The etag uses only size and modification time because listing doesn't read content."""
    return {
        "source_key": info.path.removeprefix(base_path),
        "etag": f"{info.size or 0:x}-{info.mtime_ns or 0:x}",
        "source_size": info.size,
        "source_last_modified": info.mtime,
        "is_folder": not info.is_file,
    }


def _read_block(
    filesystem: fs.FileSystem, base_path: str, block: dict, reader: RangeReader
) -> tuple[bytes, str | None]:
    path = base_path + block["source_key"]
    try:
        with io.BufferedReader(filesystem.open_input_file(path), 2**16) as file:
            content = reader(
                file, block["first_byte"], min(block["end_byte"], block["source_size"])
            )
        current_info = filesystem.get_file_info(path)
    except (FileNotFoundError, PermissionError) as error:
        return b"", f"{FILE_OPEN_ERROR}: {error}"
    is_unchanged = (current_info.size, current_info.mtime) == (
        block["source_size"],
        block["source_last_modified"],
    )
    return (content, None) if is_unchanged else (b"", FILE_CHANGED_ERROR)
