"""Utilities for running streaming jobs and backfilling them from stored tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluice.operators.batching import (
    DEFAULT_BATCHES,
    arrival_days,
    day_ranges,
    within_days,
)
from sluice.operators.joins import sparse_lookup, union_all
from sluice.schemas import (
    ARCHIVE_FILE_SCHEMA,
    BINARY,
    INPUT_TABLE_SCHEMAS,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from sluice.session import run_concurrently
from sluice.sources.archives import as_archives, is_marker_file
from sluice.sources.tables import read_documents, read_table, table_path
from sluice.storage import blobs, files
from sluice.storage.listing import (
    is_hidden,
    list_files,
    repartition_by_file_size,
    with_contents,
)
from sluice.storage.scratch import materialize, temporary_scratch
from sluice.storage.stages import CSV_OPTIONS, Stages, write_stage

_BINARY_FILE_SCHEMA = record(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BINARY
)
# By default the file source ignores files over a week older than the newest one it has seen.
_ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
_BATCH_BYTES_PER_CORE = 256 << 20
_SOURCE_FILE_SCHEMA = record(
    file_path=STRING, file_size=LONG, file_modification_time=TIMESTAMP
)
_TIMESTAMP_FORMAT_OPTIONS = {"timestampFormat": CSV_OPTIONS["timestampFormat"]}


class StreamJob(ABC):
    """Base class for jobs that incrementally update stored tables in micro-batches.

    On restart, Spark calls ``process`` with the uncommitted batch and the same batch ID. A job reads
    its tables as they were before that ID and overwrites that batch's output, so writes are
    idempotent and every row is applied exactly once. Each job type keeps its checkpoint and tables
    in its own subdirectory, so different jobs can share one root.
    """

    def __init__(self, stages: Stages, name: str):
        self.stages = stages.within(f"{name}_stream")
        self.spark = stages.spark

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, such as stateful operators, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        ``every`` is a trigger interval such as ``"1 minute"``. If omitted, the query processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        stream = self.prepare(union_all(streams))
        writer = stream.writeStream.foreachBatch(self._run_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.stages.path("progress")).start()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch():
            self.process(batch_df, batch_id)


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, **options: object
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(schema).options(**_ALL_FILES_OPTIONS | options)
    return reader.parquet(files.escape_glob(folder))


def stream_archive_files(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream files like ``stream_parquet``, with one archive row per file. Spark skips empty files."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(**_ALL_FILES_OPTIONS | options).load(
        files.escape_glob(folder)
    )
    files_df = files_df.withColumnsRenamed(
        {"modificationTime": "modified_at", "length": "size_bytes"}
    )
    if blobs.is_supported(files.qualify_path(spark, folder)):
        # Spark only lists the files in this case, so its 2 GiB file size limit does not apply.
        return as_archives(with_contents(files_df.drop("content")))
    return as_archives(files_df.withColumn("location", F.lit(None).cast(STRING)))


def watch_archives(
    job: StreamJob, folder: str, every: str | None = None, sweep_seconds: float = 60
) -> None:
    """Run a job on a directory's files, at a trigger interval or until all are processed.

    Spark's file source skips empty files and names that begin with an underscore or a dot. A scan
    at startup and then every ``sweep_seconds`` stages those files for a second stream, so each of
    them is also loaded or quarantined exactly once.
    """
    spark = job.spark
    inbox_path = job.stages.path("inbox/overlooked")

    @temporary_scratch()
    def stage_skipped_files() -> None:
        if not blobs.is_supported(files.qualify_path(spark, folder)):
            return
        staged_paths = _read_inbox(spark, inbox_path, ARCHIVE_FILE_SCHEMA).selectExpr(
            "archive_path AS path"
        )
        is_skipped = (is_hidden() | (F.col("size_bytes") == 0)) & ~is_marker_file()
        new_files = (
            list_files(spark, folder)
            .filter(is_skipped)
            .join(staged_paths, "path", "left_anti")
        )
        if not new_files.isEmpty():
            write_stage(
                as_archives(with_contents(repartition_by_file_size(new_files))),
                f"{inbox_path}/{uuid4().hex}",
            )

    files.make_folder(spark, inbox_path)
    stage_skipped_files()
    max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    archives = stream_archive_files(spark, folder, maxBytesPerTrigger=max_bytes)
    query = job.start(
        archives, stream_parquet(spark, inbox_path, ARCHIVE_FILE_SCHEMA), every=every
    )
    try:
        while not query.awaitTermination(sweep_seconds):
            stage_skipped_files()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamSource:
    """An input table used as a streaming source.

    Attributes:
        table: The table name.
        instant: The name of the arrival timestamp column.
        is_costly: Whether the job parses each row, making even a small table worth repartitioning.
        unused: Columns that the job does not need, which are pruned from the scan.
    """

    table: str
    instant: str
    is_costly: bool = False
    unused: tuple[str, ...] = ()

    def stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's current contents as a static DataFrame."""
        read = read_documents if self.is_costly else read_table
        return read(spark, data_dir, self.table).drop(*self.unused)

    def stream(self, spark: SparkSession, data_dir: str, batches: int) -> DataFrame:
        """Stream a table directory in size-limited micro-batches, oldest file first."""
        path = table_path(data_dir, self.table)
        cores = spark.sparkContext.defaultParallelism
        _, total_bytes = files.get_file_count_and_size(spark, path)
        max_bytes = min(total_bytes // batches + 1, _BATCH_BYTES_PER_CORE * cores)
        # Recursive file lookup would leave the partition columns null.
        options = {"maxBytesPerTrigger": max_bytes, "recursiveFileLookup": False}
        return stream_parquet(
            spark, path, INPUT_TABLE_SCHEMAS[self.table], **options
        ).drop(*self.unused)


def stream_tables(
    job: StreamJob, data_dir: str, sources: Sequence[StreamSource], batches: int
) -> DataFrame:
    """Run all available source rows through a job that tolerates out-of-order input.

    Directories are streamed in place: nothing is copied, and later runs read only files with new
    names. If any table is a single file, and so a single batch, the tables are replayed by day range.
    A job that started with a replay stays in that mode, as its checkpoint covers only those sources.
    """
    spark = job.spark
    all_directories = all(
        files.is_folder(spark, table_path(data_dir, source.table)) for source in sources
    )
    if not all_directories or any(
        files.exists(spark, _inbox_path(job, source.instant)) for source in sources
    ):
        return replay(
            job,
            {source.instant: source.stored(spark, data_dir) for source in sources},
            batches,
        )
    job.start(
        *(source.stream(spark, data_dir, batches) for source in sources)
    ).awaitTermination()
    return job.result()


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Backfill a job from ``tables``, a mapping of arrival timestamp column to stored table.

    Rows missing from the job's inbox directories are staged there one day range at a time. After
    each range, the job resumes from its checkpoint and processes them. An interrupted replay thus
    resumes where it stopped, and a later one processes only new rows. Files recorded by a completed
    replay are skipped using file metadata, so each table must be a file scan.
    """
    spark = job.spark
    manifest_path = job.stages.path("replayed_files")
    inbox_paths = {time_column: _inbox_path(job, time_column) for time_column in tables}
    unseen = {
        time_column: _filter_unseen_files(rows, manifest_path)
        for time_column, rows in tables.items()
    }
    pending = {
        name: _filter_undelivered_rows(rows, name, inbox_paths[name])
        for name, rows in unseen.items()
    }

    def stage_rows(time_column: str, days: range) -> None:
        folder = (
            f"{inbox_paths[time_column]}/days-{days.start}-{days.stop}-{uuid4().hex}"
        )
        write_stage(within_days(pending[time_column], time_column, days), folder)

    def process_available() -> None:
        streams = [
            stream_parquet(spark, inbox_paths[name], tables[name].schema)
            for name in tables
        ]
        job.start(*streams).awaitTermination()

    all_days = arrival_days(zip(unseen.values(), unseen))
    is_first_run = all(
        pending[time_column] is rows for time_column, rows in unseen.items()
    )
    pending_days = set(
        all_days if is_first_run else arrival_days(zip(pending.values(), pending))
    )
    for days in day_ranges(all_days, batches):
        if not pending_days.isdisjoint(days):
            run_concurrently(
                spark,
                *(partial(stage_rows, time_column, days) for time_column in tables),
            )
            process_available()
    if all_days and not pending_days:
        process_available()
    write_stage(union_all(map(_get_source_files, tables.values())), manifest_path)
    return job.result()


def _inbox_path(job: StreamJob, time_column: str) -> str:
    return job.stages.path(f"inbox/{time_column}")


def _read_inbox(spark: SparkSession, inbox_path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(
        files.escape_glob(inbox_path), recursiveFileLookup=True
    )


def _get_source_files(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(f"_metadata.{name}" for name in _SOURCE_FILE_SCHEMA.names)
    ).distinct()


def _filter_unseen_files(rows: DataFrame, manifest_path: str) -> DataFrame:
    """Return rows from new or modified files. Spark prunes older files by modification time."""
    spark = rows.sparkSession
    if not files.is_finished(spark, manifest_path):
        return rows
    seen_files = files.read_parquet(spark, manifest_path, _SOURCE_FILE_SCHEMA)
    new_files = materialize(
        _get_source_files(rows).subtract(seen_files), "unseen-files"
    )
    recent_rows = rows.filter(
        _is_in_time_range(new_files, "file_modification_time", "_metadata.")
    )
    rows_with_path = recent_rows.select("*", "_metadata.file_path")
    return sparse_lookup(rows_with_path, new_files, ["file_path"], "left_semi").drop(
        "file_path"
    )


def _filter_undelivered_rows(
    rows: DataFrame, time_column: str, inbox_path: str
) -> DataFrame:
    """Return rows not yet in the inbox, comparing row hashes within the same time range."""
    spark = rows.sparkSession
    if not files.exists(spark, inbox_path):
        return rows
    delivered = _read_inbox(spark, inbox_path, rows.schema).filter(
        _is_in_time_range(rows, time_column)
    )
    row_hash = F.md5(
        F.to_json(F.struct(*rows.columns), _TIMESTAMP_FORMAT_OPTIONS)
    ).alias("_digest")
    new_hashes = materialize(
        rows.select(row_hash).subtract(delivered.select(row_hash)), "undelivered"
    )
    return sparse_lookup(
        rows.select("*", row_hash), new_hashes, ["_digest"], "left_semi"
    ).drop("_digest")


def _is_in_time_range(rows: DataFrame, time_column: str, prefix: str = "") -> Column:
    """Build a filter for the time range of ``rows``, using literal bounds for predicate pushdown."""
    min_max = rows.agg(
        F.unix_micros(F.min(time_column)), F.unix_micros(F.max(time_column))
    ).first()
    bounds = (F.timestamp_micros(F.lit(micros).cast(LONG)) for micros in min_max)
    return F.col(prefix + time_column).between(*bounds)
