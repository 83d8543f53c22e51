"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"


def writer_with_success_marker(
    df: DataFrame, mode: str = "overwrite"
) -> DataFrameWriter:
    """Return a writer that creates a success marker even if the cluster disables them."""
    return df.write.mode(mode).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern without fetching them from the JVM."""
    fs, hadoop_path = locate(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves the same way on every executor."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet table at a literal path, without glob expansion."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(escape_glob(path))


def replace_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a table by writing to a sibling staging directory and calling ``swap_table``.

    An interrupted write never loses the old data, and ``df`` may read from the table it replaces.
    """
    spark, (parent_dir, _, table_name) = df.sparkSession, path.rpartition("/")
    staging_path = f"{parent_dir}/.{table_name}-{uuid4().hex}"
    writer_with_success_marker(df, "errorifexists").parquet(staging_path)
    swap_table(spark, staging_path, path)


def swap_table(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the fully written staging directory ``draft`` to the table's path.

    The previous version is moved to a sibling ``_replaced/`` directory rather than deleted.
    Expiring old versions is left to the table's owner.
    """
    if exists(spark, path):
        _rename(
            spark, path, f"{_versions_folder(path)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
    _rename(spark, draft, path)


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the table's path, or that of its latest backup if ``swap_table`` was interrupted."""
    if exists(spark, path):
        return path
    return max(glob(spark, f"{escape_glob(_versions_folder(path))}/*"), default=path)


def _versions_folder(path: str) -> str:
    parent_dir, _, table_name = path.rpartition("/")
    return f"{parent_dir}/_replaced/{table_name}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"Cannot rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file without starting a Spark job."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file without starting a Spark job."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
