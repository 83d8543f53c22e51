"""Raw ingestion of provider files from a landing folder into a content-addressed raw store.

Nothing is parsed here. Every file is stored unchanged, its archive members are verified, and it is
routed to a load based on its contents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import ExtractionError, failing_as
from sluice.functions.columns import first_matching_label, alias_columns
from sluice.operators.cleaning import dedupe_first
from sluice.operators.expansion import SizedRows
from sluice.operators.joins import lookup
from sluice.schemas import BINARY, LONG, STRING, TIMESTAMP, record
from sluice.session import run_concurrently
from sluice.sources.archives import (
    content_address,
    file_sha1,
    part_row,
    copy_to_content_store,
    unpack_archives,
    with_parts_unpacked,
)
from sluice.sources.zip_parts import (
    Archive,
    ArchiveRejectedError,
    ZipPart,
    split_archive,
)
from sluice.storage import files
from sluice.storage.incremental import KeyedTable, next_batch_id
from sluice.storage.listing import list_files, repartition_by_file_size, with_contents
from sluice.storage.scratch import materialize, temporary_scratch
from sluice.storage.stages import Stages

FEED, PAPERS = "feed", "papers"

# Target uncompressed size of each archive part that a task verifies.
PART_BYTES = 64 << 20

_HASH_COLUMN = "meta_sha1_hash"
_FILE_VERSION_SCHEMA = record(
    landing_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP
)
_VERIFICATION_SCHEMA = record(damaged_members=LONG, unpacked_bytes=LONG)
_MEMBER_COUNTS_SCHEMA = record(members=LONG, csv_members=LONG, json_members=LONG)
_CONTENTS_SCHEMA = record(
    record(meta_sha1_hash=STRING, members=LONG), _VERIFICATION_SCHEMA, route=STRING
)
_QUARANTINE_SCHEMA = record(
    _FILE_VERSION_SCHEMA,
    meta_sha1_hash=STRING,
    location=STRING,
    stage=STRING,
    reason=STRING,
)


class RawStore:
    """A content-addressed file store, deduplicated by SHA-1, with a manifest and a quarantine.

    A copy gets its final name only once it is complete and its digest matches, and the manifest is
    written last, so an interrupted sweep is safe to rerun.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._spark = spark
        self._stages = Stages.under(spark, root, "raw")
        path = self._stages.path
        key_columns = ["landing_path"]
        self._objects = files.qualify_path(spark, path("objects"))
        self._manifest = KeyedTable(
            spark,
            path("manifest"),
            record(_FILE_VERSION_SCHEMA, _CONTENTS_SCHEMA),
            key_columns,
        )
        self._refused = KeyedTable(
            spark, path("quarantine"), _QUARANTINE_SCHEMA, key_columns
        )

    @failing_as(ExtractionError)
    @temporary_scratch()
    def sweep(self, landing: str) -> None:
        """Recursively ingest every file in the landing folder, including hidden and empty files.

        Files whose path, size and modification time are in the manifest are skipped, and content
        already stored under another path is only hashed. A changed file replaces its manifest row,
        but its previous content is retained. The landing folder is not modified.
        """
        if not files.is_folder(self._spark, str(landing)):
            raise ExtractionError(f"There is no folder {landing}")
        batch_id = self._next_batch_id()
        known = self._manifest.read(before=batch_id)
        landing_files = list_files(self._spark, landing).withColumnRenamed(
            "relative_path", "landing_path"
        )
        new_files = materialize(
            landing_files.join(known, _FILE_VERSION_SCHEMA.names, "left_anti"),
            "new-files",
        )
        if new_files.isEmpty():
            return
        hashed = materialize(
            repartition_by_file_size(new_files).withColumn(
                _HASH_COLUMN, file_sha1("path")
            ),
            "hashed",
        )
        entries = lookup(hashed, self._store_contents(hashed, known), [_HASH_COLUMN])
        entries = materialize(entries, "manifest-entries")
        rejects = entries.filter(~F.col("route").isin(FEED, PAPERS))
        rejects = rejects.withColumn("location", content_address(self._objects))
        rejects = rejects.selectExpr("*", "'ingest' AS stage", "route AS reason")
        *_, route_counts = run_concurrently(
            self._spark,
            lambda: self._refused.rewrite(batch_id, entries, rejects),
            lambda: self._manifest.upsert(batch_id, entries),
            entries.groupBy("route").count().collect,
        )
        self._stages.report("sweep", new_files=dict(sorted(route_counts)))

    def manifest(self) -> DataFrame:
        """Return one row per file with its size, digest, ``copies``, member stats and ``route``."""
        entries = self._manifest.read(before=self._next_batch_id())
        copy_counts = entries.groupBy(_HASH_COLUMN).agg(F.count("*").alias("copies"))
        return lookup(entries, copy_counts, [_HASH_COLUMN]).select(
            "landing_path",
            "size_bytes",
            _HASH_COLUMN,
            "copies",
            *_CONTENTS_SCHEMA.names[1:],
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined files, with their ``location`` and their route as ``reason``."""
        return self._refused.read(before=self._next_batch_id())

    def archives(self, route: str) -> DataFrame:
        """Return a route's stored archives as input for ``load_feed`` or ``load_papers``."""
        entries = self._manifest.read(before=self._next_batch_id()).filter(
            F.col("route") == route
        )
        stored_files = repartition_by_file_size(
            entries.withColumn("path", content_address(self._objects))
        )
        rename_exprs = "landing_path AS archive_path", "modified_at AS arrived_at"
        return with_contents(stored_files).selectExpr(
            *rename_exprs, "content", "location", _HASH_COLUMN
        )

    def _store_contents(self, hashed: DataFrame, known: DataFrame) -> DataFrame:
        """Store and inspect new content, and return the content metadata for each distinct hash."""
        distinct = dedupe_first(
            hashed.select(_HASH_COLUMN, "path", "size_bytes"), [_HASH_COLUMN], ["path"]
        )
        distinct = distinct.join(
            known.select(_CONTENTS_SCHEMA.names).distinct(), _HASH_COLUMN, "left"
        )
        distinct = materialize(distinct, "distinct-files")
        copy_columns = alias_columns(
            content=F.lit(None).cast(BINARY),
            location=copy_to_content_store("path", self._objects),
        )
        new_files = repartition_by_file_size(distinct.filter(F.isnull("route")))
        stored = new_files.select(
            F.col(_HASH_COLUMN).alias("archive_path"), *copy_columns
        )
        inspected = inspect_archives(stored).withColumnRenamed(
            "archive_path", _HASH_COLUMN
        )
        return inspected.unionByName(
            distinct.filter(F.isnotnull("route")).select(_CONTENTS_SCHEMA.names)
        )

    def _next_batch_id(self) -> int:
        return next_batch_id(self._manifest, self._refused)


def ingest_landing_zone(spark: SparkSession, landing: str, raw_store: str) -> DataFrame:
    """Ingest a landing folder into a raw store and return the store's full manifest."""
    store = RawStore(spark, raw_store)
    store.sweep(landing)
    return store.manifest()


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Verify every archive member, regardless of name, and assign each archive a ``route``.

    Members are streamed and discarded, so they can be any size, and large archives are split
    across tasks. The counts are null for files without a readable ZIP central directory.
    """
    part_bytes = PART_BYTES

    def inspect_archive(archive: Archive) -> SizedRows:
        try:
            directory = archive.directory(check_name=False)
        except ArchiveRejectedError:
            yield {}, 0
            return
        names = [entry.orig_filename.lower() for entry in directory.infolist()]
        counts = (
            sum(name.endswith(suffix) for name in names)
            for suffix in ("", ".csv", ".json")
        )
        yield dict(zip(_MEMBER_COUNTS_SCHEMA.names, counts)) | dict.fromkeys(
            _VERIFICATION_SCHEMA.names, 0
        ), 0
        parts = split_archive(archive, directory, "", part_bytes)
        yield from (
            _verify_members(parts[0]) if len(parts) == 1 else map(part_row, parts)
        )

    stats_schema = record(_MEMBER_COUNTS_SCHEMA, _VERIFICATION_SCHEMA)
    stats = unpack_archives(
        archives, inspect_archive, record(stats_schema, part=BINARY)
    )
    stats = with_parts_unpacked(stats, _verify_members, _VERIFICATION_SCHEMA)
    totals = stats.groupBy("archive_path").agg(
        *(F.sum(n).alias(n) for n in stats_schema.names)
    )
    route = first_matching_label(
        {
            "unreadable": F.isnull("members"),
            "damaged": F.col("damaged_members") > 0,
            FEED: F.col("csv_members") == 1,
            PAPERS: F.col("json_members") > 0,
            "unknown": F.lit(True),
        }
    )
    return totals.select(
        "archive_path", "members", *_VERIFICATION_SCHEMA.names, route.alias("route")
    )


def _verify_members(part: ZipPart) -> SizedRows:
    sizes = [member.verify() for member in part.members()]
    yield {
        "damaged_members": sizes.count(None),
        "unpacked_bytes": sum(filter(None, sizes)),
    }, 0
