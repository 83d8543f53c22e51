"""Distributed file listing: executors list folders level by level and read contents as needed.

Spark's built-in file index is held on the driver and skips empty and hidden files. This listing is
a materialized table, so it scales to any number of files and includes all of them.
"""

import logging
import math
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import StageError
from sluice.operators.expansion import SizedRows, flat_map_rows
from sluice.operators.joins import union_all
from sluice.schemas import BINARY, BOOLEAN, LONG, STRING, TIMESTAMP, record
from sluice.session import no_rows
from sluice.storage import blobs, files
from sluice.storage.scratch import materialize

log = logging.getLogger(__name__)

Paths = str | os.PathLike | Sequence[str | os.PathLike]

# Files up to this size are inlined in their row. Larger files are referenced by path.
ROW_BYTES = 16 << 20

FILE_LISTING_SCHEMA = record(
    path=STRING, relative_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP
)
_ENTRY_SCHEMA = record(FILE_LISTING_SCHEMA, is_folder=BOOLEAN)
_TASK_BYTES = 128 << 20
_FILE_OPEN_COST_BYTES = 256 << 10
_FOLDERS_PER_TASK = 1_000


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Recursively list the given files and folders, returning one row per file.

    Paths are literal, not globs, and a missing path raises ``StageError``. ``relative_path`` is
    relative to the input folder, and empty for a file passed directly. Each folder level is one
    Spark job, in which each folder is listed by a single task.
    """
    roots = qualify_existing_paths(spark, paths)
    roots_table = pa.table({"path": pa.array(roots, pa.string())})
    folders = spark.createDataFrame(roots_table).withColumn("relative_path", F.lit(""))
    levels = [no_rows(spark, _ENTRY_SCHEMA)]
    n_folders = len(roots)
    while n_folders:
        if n_folders > 1:
            folders = repartition_evenly(
                folders, n_folders, n_folders / _FOLDERS_PER_TASK
            )
        entries = flat_map_rows(
            folders, ["path", "relative_path"], _list_entries, _ENTRY_SCHEMA
        )
        levels.append(materialize(entries, "listing"))
        folders = levels[-1].filter("is_folder").select("path", "relative_path")
        n_folders = folders.count()
    return union_all(levels).filter("NOT is_folder").select(FILE_LISTING_SCHEMA.names)


def scan_files(spark: SparkSession, paths: Paths, wanted: Column) -> DataFrame:
    """List the files matching the ``wanted`` predicate and load them using ``with_contents``.

    Falls back to the ``binaryFile`` source on file systems that only Spark can open. That source
    skips empty and hidden files, and fails on files over 2 GiB.
    """
    roots = qualify_existing_paths(spark, paths)
    if all(map(blobs.is_supported, roots)):
        return with_contents(
            repartition_by_file_size(list_files(spark, roots).filter(wanted))
        )
    log.warning("Empty and hidden files cannot be listed under %s", ", ".join(roots))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return union_all(
        reader.load(files.escape_glob(root)).selectExpr(
            "path",
            f"substr(path, {len(root) + 2}) AS relative_path",
            "length AS size_bytes",
            "modificationTime AS modified_at",
            "content",
            "string(NULL) AS location",
        )
        for root in roots
    ).filter(wanted)


def with_contents(listed: DataFrame) -> DataFrame:
    """Add the ``content`` of each small file and the ``location`` of each large one."""
    max_inline_bytes = ROW_BYTES

    def load_content(path: str, size: int) -> SizedRows:
        if size > max_inline_bytes:
            yield {"location": path}, 0
        else:
            yield {"content": blobs.open_file(path).read()}, size

    sources = listed.selectExpr("*", "path AS _path", "size_bytes AS _size")
    return flat_map_rows(
        sources,
        ["_path", "_size"],
        load_content,
        record(content=BINARY, location=STRING),
    )


def repartition_by_file_size(listed: DataFrame) -> DataFrame:
    """Repartition a materialized listing based on its total ``size_bytes`` and file open cost."""
    n_files, total_bytes = listed.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    return repartition_evenly(
        listed, n_files, (total_bytes + n_files * _FILE_OPEN_COST_BYTES) / _TASK_BYTES
    )


def repartition_evenly(rows: DataFrame, n_rows: int, n_tasks: float) -> DataFrame:
    """Spread expensive rows over ``n_tasks`` partitions: at least one per core, up to ``n_rows``."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(min(n_rows, max(n_cores, math.ceil(n_tasks))), 1))


def is_hidden() -> Column:
    """Match files that Spark would skip, such as those with a ``_`` or ``.`` path segment prefix."""
    return F.col("relative_path").rlike(r"(^|/)(\.|_[^/=]*(/|\z))|\._COPYING_\z")


def qualify_existing_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the fully qualified paths, raising ``StageError`` if any is missing."""
    names = [
        str(name)
        for name in ([paths] if isinstance(paths, str | os.PathLike) else paths)
    ]
    if missing := [name for name in names if not files.exists(spark, name)]:
        raise StageError(f"There is no {', '.join(missing)}")
    return [files.qualify_path(spark, name) for name in names]


def _list_entries(path: str, relative_path: str) -> SizedRows:
    for suffix, info in _list_children(path, is_named=not relative_path):
        entry = {
            "path": path + suffix,
            "relative_path": (relative_path + suffix).removeprefix("/"),
            "size_bytes": info.size,
            # Truncate to milliseconds to match Spark's file sources.
            "modified_at": (info.mtime_ns or 0) // 10**6 * 1000,
            "is_folder": not info.is_file,
        }
        yield entry, 2 * len(path + suffix)


def _list_children(path: str, is_named: bool) -> Iterator[tuple]:
    file_system, fs_path = blobs.resolve_filesystem(path)
    if is_named and (root_info := file_system.get_file_info(fs_path)).is_file:
        yield "", root_info
        return
    for info in file_system.get_file_info(FileSelector(fs_path, allow_not_found=True)):
        if info.type in (FileType.File, FileType.Directory):
            yield f"/{info.base_name}", info
