"""Stages: typed datasets, named ``<stem>__<stage>``, that are passed between pipeline steps."""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.errors import StageError
from sluice.schemas import STRING
from sluice.session import no_rows
from sluice.storage import files
from sluice.storage.buckets import Buckets
from sluice.storage.csv_files import read_csv_files
from sluice.storage.listing import is_hidden, scan_files
from sluice.storage.routing import ACCEPTED, Routes
from sluice.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

PARSED = "parsed"
TRANSFORMED = "transformed"
VALIDATION_RESULTS = "validation_results"

# Standard CSV that preserves surrounding whitespace, embedded newlines and microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}
# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# if nullValue is non-empty, so set it to a sentinel that never occurs in the data.
_CSV_READ_OPTIONS = CSV_OPTIONS | {
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\x00null\x00",
}
# Fields may contain newlines, so CSV files are not splittable and each is read by one task. This
# limit keeps files of short records under about 100 MB. Documents can be any length, so their row
# limit is derived from text size: a power of two with an exponent in the range below.
RECORDS_PER_CSV_FILE = 500_000
_TEXT_BYTES_PER_CSV_FILE = 64 << 20
_LEAST_POWER, _GREATEST_POWER = 4, 18


def write_stage(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "overwrite",
    rows_per_csv_file: int | None = RECORDS_PER_CSV_FILE,
) -> None:
    """Write a stage as Parquet, or as CSV files that each have a header and a bounded row count.

    If ``rows_per_csv_file`` is None, it is estimated from the size of the string columns. That
    takes an extra pass over the data, so pass a materialized DataFrame.
    """
    options = {}
    if file_format == "csv":
        max_rows = (
            _estimate_rows_per_file(df)
            if rows_per_csv_file is None
            else rows_per_csv_file
        )
        options = CSV_OPTIONS | {"maxRecordsPerFile": max_rows}
    files.writer_with_success_marker(df, mode).format(file_format).options(
        **options
    ).save(path)


def _estimate_rows_per_file(df: DataFrame) -> int:
    """Return the largest row limit that keeps files within the size cap, or else the minimum.

    Large rows tend to cluster, such as the authors of one paper, so an average would be misleading.
    For each power of two, sum string sizes over the exact chunks of rows that would share a file.
    """
    string_sizes = (
        F.zeroifnull(F.octet_length(df[f.name]))
        for f in df.schema
        if f.dataType == STRING
    )
    row_size = sum(string_sizes, F.lit(0).cast("long"))
    sizes_df = df.select(
        F.monotonically_increasing_id().alias("id"), row_size.alias("size")
    )
    exponents = F.explode(F.lit(list(range(_LEAST_POWER + 1, _GREATEST_POWER + 1))))
    chunks = sizes_df.withColumn("power", exponents).groupBy(
        "power", F.expr("id >> power")
    )
    oversized_df = chunks.agg(F.sum("size").alias("size")).filter(
        F.col("size") > _TEXT_BYTES_PER_CSV_FILE
    )
    (exponent,) = oversized_df.agg(F.min("power")).first()
    return 1 << (exponent - 1 if exponent else _GREATEST_POWER)


def read_stage(
    spark: SparkSession,
    path: str,
    stage: str,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a stage with the given schema, validating that its name ends in ``__<stage>``."""
    _validate_stage_name(path, stage, file_format)
    options = _CSV_READ_OPTIONS if file_format == "csv" else {}
    reader = spark.read.format(file_format).options(**options).schema(schema)
    return reader.load(files.escape_glob(path))


def open_stage(
    spark: SparkSession,
    path: str,
    stage: str,
    schema: StructType,
    optional_cols: Collection[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Like ``read_stage``, for an externally produced CSV or Parquet stage.

    Columns are resolved by name, using each CSV file's own header, and extra columns are ignored.
    Only ``optional_cols`` may be missing. A CSV file may also omit the ``position`` column, which
    then defaults to the record number within the file.
    """
    path = str(path)
    file_format = stage_format(spark, path)
    _validate_stage_name(path, stage, file_format)
    if file_format == "csv":
        files_df = scan_files(spark, path, ~is_hidden())
        df = read_csv_files(files_df, schema, [*optional_cols, position])
        if position:
            df = df.withColumn(position, F.coalesce(position, "record_no"))
        return df.select(schema.names)
    buckets = Buckets.of(spark, path)
    if buckets and not files.count_glob_matches(
        spark, f"{files.escape_glob(path)}/*.parquet"
    ):
        # An empty bucketed table has no files to infer a schema from.
        return no_rows(spark, schema)
    actual_cols = files.read_parquet(spark, path).columns
    if missing_cols := [
        name for name in schema.names if name not in (*actual_cols, *optional_cols)
    ]:
        raise StageError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return (
        buckets.read(spark, path, schema)
        if buckets
        else read_stage(spark, path, stage, schema)
    )


def stage_format(spark: SparkSession, path: str) -> str:
    """Return ``"csv"`` for a CSV file or a folder of CSV files, otherwise ``"parquet"``."""
    pattern = f"{files.escape_glob(path)}/*.csv"
    is_csv = path.endswith(".csv") or files.count_glob_matches(spark, pattern)
    return "csv" if is_csv else "parquet"


def _validate_stage_name(path: str, stage: str, file_format: str) -> None:
    if not path.rstrip("/").removesuffix(f".{file_format}").endswith(f"__{stage}"):
        raise StageError(f"Expected a stage whose name ends in '__{stage}', got {path}")


@dataclass(frozen=True)
class Stages:
    """Manages one job's stages, quarantine tables and reports under ``root``."""

    spark: SparkSession
    root: str
    stem: str
    file_format: str = "parquet"
    rows_per_csv_file: int | None = RECORDS_PER_CSV_FILE

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        stem: str,
        file_format: str = "parquet",
    ) -> "Stages":
        """Create an instance rooted at ``out_dir``, defaulting to a new scratch folder."""
        return cls(
            spark, str(out_dir or scratch_folder(spark, stem)), stem, file_format
        )

    def within(self, folder: str) -> "Stages":
        """Return a copy rooted at a subfolder, to avoid name collisions with other jobs."""
        return replace(self, root=f"{self.root}/{folder}")

    def of_documents(self) -> "Stages":
        """Return a copy that splits CSV output by text size, for rows of arbitrary length."""
        return replace(self, rows_per_csv_file=None)

    def path(self, stage: str) -> str:
        """Return the stage's storage path."""
        return f"{self.root}/{self.stem}__{stage}"

    def is_finished(self, *stages: str) -> bool:
        """Return whether all the given stages were fully written."""
        return all(files.is_finished(self.spark, self.path(stage)) for stage in stages)

    def version(self, stage: str) -> str:
        """Return a fingerprint of the stage's files that changes when files are added."""
        return "-".join(
            map(str, files.get_file_count_and_size(self.spark, self.path(stage)))
        )

    def is_made_from(self, stage: str, version: str) -> bool:
        """Return whether ``mark_made_from`` recorded this version since the stage's last write."""
        return files.exists(self.spark, f"{self.path(stage)}/_FROM_{version}")

    def mark_made_from(self, stage: str, version: str) -> None:
        """Write a marker recording which input version a completed stage was built from."""
        files.write_text(self.spark, f"{self.path(stage)}/_FROM_{version}", "")

    def write(self, stage: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write the stage and return a DataFrame that reads it back."""
        write_stage(
            df, self.path(stage), self.file_format, mode, self.rows_per_csv_file
        )
        return self.read(stage, df.schema)

    def write_bucketed(self, stage: str, df: DataFrame, buckets: Buckets) -> DataFrame:
        """Like ``write``, but as bucketed Parquet. ``open_stage`` uses the bucketing on read."""
        if self.file_format != "parquet":
            raise StageError("Only Parquet stages can have buckets")
        return buckets.write(df, self.path(stage))

    def adopt(self, stage: str, routes: Routes) -> DataFrame:
        """Promote accepted rows from a sibling ``routes`` folder to the stage and read it back.

        Parquet output is renamed rather than rewritten, so the stage is published atomically.
        """
        accepted_df = routes.kept()
        if self.file_format != "parquet" or not routes.has(ACCEPTED):
            return self.write(stage, accepted_df)
        files.write_text(
            self.spark, f"{routes.folder(ACCEPTED)}/{files.SUCCESS_MARKER}", ""
        )
        files.swap_table(self.spark, routes.folder(ACCEPTED), self.path(stage))
        return self.read(stage, accepted_df.schema)

    def read(self, stage: str, schema: StructType) -> DataFrame:
        """Read the stage with the given schema."""
        return read_stage(self.spark, self.path(stage), stage, schema, self.file_format)

    def report(self, step: str, **metrics: object) -> None:
        """Log a step's metrics and write them as JSON alongside the stages."""
        metrics_json = json.dumps(metrics)
        log.info("%s %s: %s", self.stem, step, metrics_json)
        files.write_text(
            self.spark, self.path(f"{step}_report.json"), metrics_json + "\n"
        )
