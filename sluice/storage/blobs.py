"""Read and write individual files inside a task using PyArrow file systems.

Spark's built-in sources can only read a binary file in full. These helpers let a task read only
the byte ranges it needs. Paths are fully qualified and unescaped, as Hadoop prints them.
"""

import hashlib
import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyarrow.fs import FileSystem, FileType

from sluice.errors import StorageError

BLOCK_BYTES = 1 << 20

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_FULL_PATH = re.compile(r"(?s)([^:/]+):(?://([^/]*))?(.*)")
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def is_supported(path: str) -> bool:
    """Return whether the path has a URI scheme that tasks can open directly."""
    return path.partition(":")[0] in _SCHEMES


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI to its PyArrow file system and the path within that file system."""
    if not is_supported(path):
        raise StorageError(f"{path} lies on none of {', '.join(_SCHEMES)}")
    scheme, authority, uri_path = _FULL_PATH.fullmatch(path).groups("")
    root_uri = f"{_SCHEMES[scheme]}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    fs, base_path = _filesystem_cache[root_uri]
    return fs, base_path.rstrip("/") + uri_path


class RangeReader(io.RawIOBase):
    """A seekable stream of ``size`` bytes, fetched on demand with ``read_at(count, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], size: int):
        self._read_at = read_at
        self._size = size
        self._offset = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError("A file has no negative offsets")
        self._offset = max((0, self._offset, self._size)[whence] + offset, 0)
        return self._offset

    def readinto(self, buffer: memoryview) -> int:
        count = min(len(buffer), self._size - self._offset)
        data = self._read_at(count, self._offset) if count > 0 else b""
        buffer[: len(data)] = data
        self._offset += len(data)
        return len(data)


def open_file(path: str) -> BinaryIO:
    """Open a file of any size as a seekable binary stream.

    Storage failures raise ``StorageError`` so that the task is retried. An ``OSError`` would be
    mistaken for corrupt content, and a valid file would be permanently rejected.
    """
    fs, fs_path = resolve_filesystem(path)
    with _wrap_storage_errors(path):
        source = fs.open_input_file(fs_path)
        size = source.size()

    def read_at(count: int, offset: int) -> bytes:
        with _wrap_storage_errors(path):
            return source.read_at(count, offset)

    return io.BufferedReader(RangeReader(read_at, size), min(BLOCK_BYTES, size + 1))


@contextmanager
def replacing(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and move it to ``path`` on success.

    This ensures that a failed or duplicate task attempt never leaves a partial file at ``path``.
    """
    fs, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    fs.create_dir(parent_dir)
    sink = fs.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            yield sink
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)


def compute_sha1(path: str) -> str:
    """Return the SHA-1 digest of a file as lowercase hex."""
    return hashlib.file_digest(open_file(path), "sha1").hexdigest()


def copy_if_absent(source: str, target: str, expected_sha1: str) -> str:
    """Copy a file to a content-addressed target and verify its SHA-1, unless the target exists."""
    fs, fs_path = resolve_filesystem(target)
    if fs.get_file_info(fs_path).type == FileType.NotFound:
        with open_file(source) as reader, replacing(target) as writer:
            digest = hashlib.sha1()
            while block := reader.read(BLOCK_BYTES):
                digest.update(block)
                writer.write(block)
            if digest.hexdigest() != expected_sha1:
                raise StorageError(f"{source} changed while it was being stored")
    return target


@contextmanager
def _wrap_storage_errors(path: str) -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(f"Cannot read {path}: {error}") from error
