"""ZIP archives as rows of ``archive_path, arrived_at, content``, unpacked on the executors.

A file too large to inline in a row has a ``location`` instead of content.

Any error rejects the whole archive. Most archives are small, so one task reads and validates each,
and a single write stores both the valid rows and the rejects. An archive too large for one task is
split into parts, which a second job reads in parallel and validates as a whole.
"""

import hashlib
import zlib
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.errors import ExtractionError, failing_as
from sluice.functions.columns import alias_columns
from sluice.operators.expansion import SizedRows, flat_map_rows
from sluice.operators.joins import sparse_lookup, union_all
from sluice.schemas import (
    BINARY,
    BOOLEAN,
    INT,
    LONG,
    QUARANTINED_ARCHIVE_SCHEMA,
    STRING,
    record,
)
from sluice.sources.zip_parts import Archive, ArchiveRejectedError
from sluice.storage import blobs, files
from sluice.storage.listing import Paths, repartition_evenly, is_hidden, scan_files
from sluice.storage.routing import Routes
from sluice.storage.scratch import materialize

# Routing outcomes for archives that are rejected or split into parts for further processing.
REFUSED, SPLIT, PART = "refused", "split", "part"

ROUTED_SCHEMA = record(
    outcome=STRING, reason=STRING, content=BINARY, location=STRING, part=BINARY
)
MEMBER_SCHEMA = record(
    archive_problem=STRING,
    member_ordinal=INT,
    member_name=STRING,
    size_bytes=LONG,
    is_wanted=BOOLEAN,
)

_ARCHIVE_KEY_COLUMNS = ["archive_path", "meta_sha1_hash"]
_MAX_LONG = 2**63 - 1
_PARTS_PER_TASK = 8


@failing_as(ExtractionError)
def scan_archives(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one row per file, scanning directories recursively. Raise if a path is missing.

    Paths are literal, not glob patterns. Non-archive files are included so that extraction can
    record them as rejects, except for marker files such as ``_SUCCESS`` within a directory.
    """
    return as_archives(scan_files(spark, paths, ~is_marker_file()))


def is_marker_file() -> Column:
    """Check whether a listed file is a marker: hidden and without a ``.zip`` extension."""
    return is_hidden() & ~F.lower("path").endswith(".zip")


def as_archives(listing: DataFrame) -> DataFrame:
    """Map a batch or streaming ``with_contents`` file listing to the archive columns."""
    return listing.selectExpr(
        "path AS archive_path", "modified_at AS arrived_at", "content", "location"
    )


def fingerprint(archives: DataFrame, *settings: object) -> str:
    """Hash the archives' paths, arrival times and contents together with the read settings."""
    digest = F.xxhash64("archive_path", "arrived_at", "meta_sha1_hash")
    summary = (
        with_sha1_hash(archives)
        .agg(F.count("*"), F.sum(digest.cast("decimal(38, 0)")))
        .first()
    )
    return hashlib.sha1(repr((*summary, *settings)).encode()).hexdigest()[:16]


def with_sha1_hash(archives: DataFrame) -> DataFrame:
    """Add ``meta_sha1_hash`` if missing. Call before unpacking to hash each archive only once."""
    if "meta_sha1_hash" in archives.columns:
        return archives
    fallback_hashes = [file_sha1("location")] if "location" in archives.columns else []
    return archives.withColumn(
        "meta_sha1_hash", F.coalesce(F.sha1("content"), *fallback_hashes)
    )


def file_sha1(path_column: str) -> Column:
    """Compute the SHA-1 of each file referenced by ``path_column``, reading it in blocks."""

    @F.arrow_udf(STRING)
    def sha1_of_file(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path and blobs.compute_sha1(path) for path in paths.to_pylist()],
            pa.string(),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call into a filter.
    return sha1_of_file.asNondeterministic()(path_column)


def with_lineage(
    df: DataFrame, ingested_at: datetime | None = None, per_member: bool = False
) -> DataFrame:
    """Add ``meta_filename`` and ``meta_ingested_at``, a millisecond timestamp shared by all rows.

    The file name is the archive's path, followed by ``:`` and the member's name if ``per_member``.
    """
    epoch_millis = round((ingested_at or datetime.now(UTC)).timestamp() * 1000)
    name_parts = ["archive_path", "member_name"] if per_member else ["archive_path"]
    return df.withColumns(
        {
            "meta_filename": F.concat_ws(":", *name_parts),
            "meta_ingested_at": F.timestamp_millis(F.lit(epoch_millis)),
        }
    )


def list_archive_members(archives: DataFrame, suffix: str) -> DataFrame:
    """Return one row per ZIP entry; ``is_wanted`` flags names ending in ``suffix``, ignoring case.

    An empty or unreadable archive yields one row with null member fields and any
    ``archive_problem``.
    """

    def list_entries(archive: Archive) -> SizedRows:
        try:
            entries = archive.directory().infolist()
        except ArchiveRejectedError as error:
            yield {"archive_problem": str(error)}, 0
            return
        if not entries:
            yield {}, 0
        for ordinal, entry in enumerate(entries, start=1):
            name = entry.orig_filename
            size = min(entry.file_size, _MAX_LONG)
            values = None, ordinal, name, size, name.lower().endswith(suffix)
            yield dict(zip(MEMBER_SCHEMA.names, values)), 0

    return unpack_archives(archives, list_entries, MEMBER_SCHEMA)


def unpack_archives(
    archives: DataFrame, unpack: Callable[[Archive], SizedRows], fields: StructType
) -> DataFrame:
    """Replace each archive's content with the rows that ``unpack`` yields for it.

    This is the extension point for other member formats.
    """
    source_columns = [
        name for name in ("content", "location") if name in archives.columns
    ]
    input_df = archives.withColumn("_path", F.col("archive_path"))
    return flat_map_rows(
        input_df, ["_path", *source_columns], lambda *row: unpack(Archive(*row)), fields
    )


def build_archive_row(
    archive: Archive, outcome: str, **fields: object
) -> tuple[dict, int]:
    """Build a ``ROUTED_SCHEMA`` row that retains the archive's content in case of quarantine."""
    row = {"outcome": outcome, "content": archive.content, "location": archive.location}
    return row | fields, len(archive.content or b"")


def part_row(part: object) -> tuple[dict, int]:
    """Serialize an archive part into a ``ROUTED_SCHEMA`` row for ``unpack_parts``."""
    payload = zlib.compress(cloudpickle.dumps(part), 1)
    return {"outcome": PART, "part": payload}, len(payload)


def unpack_parts(
    parts: DataFrame, unpack: Callable[..., SizedRows], fields: StructType
) -> DataFrame:
    """Repartition stored ``part_row`` rows evenly across tasks and flat-map ``unpack`` over them."""

    def unpack_part(payload: bytes) -> SizedRows:
        return unpack(cloudpickle.loads(zlib.decompress(payload)))

    n_parts = parts.count()
    return flat_map_rows(
        repartition_evenly(parts, n_parts, n_parts / _PARTS_PER_TASK),
        ["part"],
        unpack_part,
        fields,
    )


def with_parts_unpacked(
    df: DataFrame, unpack: Callable[..., SizedRows], fields: StructType
) -> DataFrame:
    """Replace each ``part_row`` in the output of ``unpack_archives`` with its unpacked rows."""
    df = materialize(df, "unpacked", has_wide_rows=True)
    parts = df.filter(F.isnotnull("part"))
    unpacked_parts = [] if parts.isEmpty() else [unpack_parts(parts, unpack, fields)]
    return union_all([df.filter(F.isnull("part")).drop("part"), *unpacked_parts])


def route_split_archives(
    routes: Routes,
    validate_parts: Callable[[DataFrame], DataFrame],
    aggregations: Mapping[str, Column],
) -> Routes:
    """Read and validate the parts of split archives, accepting or rejecting each archive as a whole.

    ``validate_parts`` returns a row with a ``reason`` for an invalid part. ``aggregations`` reduces
    an archive's rows to its ``reason`` (null if valid) and any other columns of its reject record.
    """
    if routes.has(SPLIT):
        part_rows = materialize(validate_parts(routes.aside(PART)), "part-rows")
        split_archives = routes.aside(SPLIT)
        results = (
            union_all([part_rows, split_archives])
            .groupBy(_ARCHIVE_KEY_COLUMNS)
            .agg(*alias_columns(**aggregations))
        )
        failures = materialize(results.filter(F.isnotnull("reason")), "faulty-archives")
        rejects = sparse_lookup(
            split_archives.drop(*aggregations), failures, _ARCHIVE_KEY_COLUMNS, "inner"
        )
        valid = sparse_lookup(part_rows, failures, _ARCHIVE_KEY_COLUMNS, "left_anti")
        routes.add(union_all([valid, rejects.withColumn("outcome", F.lit(REFUSED))]))
    return routes


def build_quarantine_rows(
    routes: Routes, archives: DataFrame, path: str, *extra_columns: str
) -> DataFrame:
    """Build the rows for the quarantine at ``path``, preserving each rejected archive in full.

    Writing the rows copies each file too large to inline into ``<path>_files`` and points its
    ``location`` at the copy.
    """
    rejects = routes.aside(REFUSED).withColumn("stage", F.lit("extract"))
    if "location" in archives.columns:
        store_dir = files.qualify_path(routes.spark, f"{path}_files")
        extra_columns = (
            *extra_columns,
            copy_to_content_store("location", store_dir).alias("location"),
        )
    return rejects.select(*QUARANTINED_ARCHIVE_SCHEMA.names, *extra_columns)


def copy_to_content_store(path_column: str, folder: str) -> Column:
    """Copy each file in ``path_column`` to its ``content_address`` and return the new path."""

    @F.arrow_udf(STRING)
    def copy_files(sources: pa.Array, targets: pa.Array, digests: pa.Array) -> pa.Array:
        rows = zip(sources.to_pylist(), targets.to_pylist(), digests.to_pylist())
        return pa.array(
            [row[0] and blobs.copy_if_absent(*row) for row in rows], pa.string()
        )

    return copy_files.asNondeterministic()(
        path_column, content_address(folder), "meta_sha1_hash"
    )


def content_address(folder: str) -> Column:
    """Return the content-addressed path under ``folder`` for a row's ``meta_sha1_hash``."""
    return F.concat_ws(
        "/", F.lit(folder), F.substring("meta_sha1_hash", 1, 2), "meta_sha1_hash"
    )
