"""Readers for the input tables, using their declared schemas."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import INPUT_TABLE_SCHEMAS
from sluice.storage import files

_MIN_BYTES_PER_TASK = 256 << 10
_TARGET_BYTES_PER_TASK = 128 << 20
# Short records with repeated lineage values expand to about 20x their on-disk size in a sort.
_DENSE_BYTES_PER_TASK = 16 << 20
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return files.read_parquet(
        spark, table_path(data_dir, name), INPUT_TABLE_SCHEMAS[name]
    )


def read_dense_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a highly compressed table in partitions small enough to sort in memory.

    Spark sizes scan partitions from the config of the session that created the scan, so a large
    table is read in a separate session to leave the caller's config unchanged. In that case the
    result has no ``_metadata`` column.
    """
    _, total_bytes = files.get_file_count_and_size(spark, table_path(data_dir, name))
    num_partitions = math.ceil(total_bytes / _DENSE_BYTES_PER_TASK)
    min_partitions = (
        spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    if num_partitions <= int(min_partitions):
        return read_table(spark, data_dir, name)
    scan_session = spark.newSession()
    view_name = f"sluice_{uuid4().hex}"
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set(_MIN_SCAN_PARTITIONS_KEY, num_partitions)
    read_table(scan_session, data_dir, name).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table whose rows are expensive to parse (archives, JSON or XML)."""
    return repartition_small_table(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_small_table(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small table read from ``path`` to parallelize expensive per-row work.

    A small table stored in a few files would otherwise use only a few cores. A table large enough
    to saturate the cluster is never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, total_bytes = files.get_file_count_and_size(df.sparkSession, path)
    num_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions <= num_files or total_bytes >= cores * _TARGET_BYTES_PER_TASK:
        return df
    return df.repartition(num_partitions)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"
