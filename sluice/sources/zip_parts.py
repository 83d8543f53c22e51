"""Split a ZIP archive across tasks using its central directory.

The central directory records the offset of every member, so each task can read only the byte range
of its assigned entries. Only the task that splits the archive reads the central directory.
"""

import io
import lzma
import struct
import zipfile
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

from sluice.errors import ExtractionError
from sluice.storage import blobs

NOT_ZIP_NAME = "not_zip_name"
UNREADABLE_ZIP = "unreadable_zip"

# Errors the standard library raises for truncated, corrupt, encrypted or unsupported archives.
CORRUPT_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# An empty archive: only the end-of-central-directory record.
_EMPTY_ZIP = b"PK\x05\x06" + bytes(18)
_BYTES_PER_ENTRY = 1 << 10
_MAX_SPARK_ROW_BYTES = 2**31 - 1


class ArchiveRejectedError(Exception):
    """Raised when an archive cannot be read. The message is the rejection reason to record."""


class Member(NamedTuple):
    """A ZIP entry, with its 1-based position in the central directory and a callable to open it."""

    ordinal: int
    name: str
    size: int
    open: Callable[[], BinaryIO]

    def read(self) -> bytes | None:
        """Return the content, or None if corrupt. Raise if it exceeds Spark's row size limit."""
        try:
            with self.open() as stream:
                data = stream.read(min(self.size, _MAX_SPARK_ROW_BYTES) + 1)
        except CORRUPT_ZIP_ERRORS:
            return None
        if len(data) > _MAX_SPARK_ROW_BYTES:
            raise ExtractionError(
                f"{self.name} is larger than the 2 GiB of a Spark row"
            )
        return data

    def verify(self) -> int | None:
        """Decompress block by block and return the uncompressed size, or None if corrupt."""
        try:
            with self.open() as stream:
                return sum(map(len, iter(partial(stream.read, blobs.BLOCK_BYTES), b"")))
        except CORRUPT_ZIP_ERRORS:
            return None


@dataclass(frozen=True)
class Archive:
    """An input file in a task, backed by ``content`` starting at ``offset`` or by ``location``."""

    path: str
    content: bytes | None
    location: str | None = None
    offset: int = 0

    def open(self) -> BinaryIO:
        """Open the file as a seekable binary stream."""
        if self.location:
            return blobs.open_file(self.location)
        if not self.offset:
            return io.BytesIO(self.content or b"")
        return io.BufferedReader(
            blobs.RangeReader(self._read_at, self.offset + len(self.content))
        )

    def directory(self, check_name: bool = True) -> zipfile.ZipFile:
        """Read the central directory, or raise ``ArchiveRejectedError``."""
        if check_name and not self.path.lower().endswith(".zip"):
            raise ArchiveRejectedError(NOT_ZIP_NAME)
        try:
            return zipfile.ZipFile(self.open())
        except CORRUPT_ZIP_ERRORS as error:
            raise ArchiveRejectedError(UNREADABLE_ZIP) from error

    def narrowed(self, start: int, stop: int | None) -> "Archive":
        """Return the archive with any in-memory content sliced to the given byte range."""
        if self.location:
            return self
        start = min(max(start, 0), len(self.content))
        return Archive(self.path, self.content[start:stop], offset=start)

    def _read_at(self, count: int, offset: int) -> bytes:
        start = offset - self.offset
        return self.content[start : start + count] if start >= 0 else b""


@dataclass(frozen=True)
class ZipPart:
    """The members in one byte range of an archive, which a task can read independently."""

    archive: Archive
    entries: list[tuple[int, zipfile.ZipInfo]]

    def members(self) -> Iterator[Member]:
        """Yield the members in central directory order."""
        # ZipFile validates and decompresses any ZipInfo, even one missing from its own directory.
        reader = zipfile.ZipFile(io.BytesIO(_EMPTY_ZIP))
        reader.fp = self.archive.open()
        for ordinal, entry in sorted(self.entries):
            yield Member(
                ordinal,
                entry.orig_filename,
                entry.file_size,
                partial(reader.open, entry),
            )


def split_archive(
    archive: Archive, zip_file: zipfile.ZipFile, suffix: str, part_bytes: int
) -> list[ZipPart]:
    """Group the members ending in ``suffix`` into parts of at most ``part_bytes`` uncompressed.

    A member over the limit gets its own part. Each part covers one contiguous byte range,
    regardless of the order of the entries in the central directory.
    """
    sorted_entries = sorted(
        enumerate(zip_file.infolist(), start=1), key=lambda e: e[1].header_offset
    )
    groups, remaining_bytes = [], 0
    for ordinal, entry in sorted_entries:
        if entry.orig_filename.lower().endswith(suffix):
            size = max(entry.file_size, entry.compress_size) + _BYTES_PER_ENTRY
            if size > remaining_bytes:
                groups.append([])
                remaining_bytes = part_bytes
            groups[-1].append((ordinal, entry))
            remaining_bytes -= size
    if len(groups) == 1:
        return [ZipPart(archive, groups[0])]
    offsets = [entry.header_offset for _, entry in sorted_entries]

    def build_part(entries: list[tuple[int, zipfile.ZipInfo]]) -> ZipPart:
        next_index = bisect_right(offsets, entries[-1][1].header_offset)
        stop = offsets[next_index] if next_index < len(offsets) else None
        return ZipPart(archive.narrowed(entries[0][1].header_offset, stop), entries)

    return list(map(build_part, groups))
